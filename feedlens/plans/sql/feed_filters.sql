-- Filter settings of the LEFT and RIGHT feeds of the recons loaded by run application_1767225600000_0000002.
WITH feeds AS (
    SELECT DISTINCT reconid AS recon_id, side, feed_id
    FROM feed_config
    WHERE side IN ('LEFT', 'RIGHT')
      AND reconid IN (
        SELECT recon_id FROM audit_log
        WHERE run_id = 'application_1767225600000_0000002'
          AND comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
          AND recon_id IS NOT NULL)
)
SELECT f.recon_id, f.side, f.feed_id, r.filtercriteriaxml, r.aggregationinfo,
       r.aggregatefiltercriteriaxml
FROM feeds f
LEFT JOIN (SELECT * FROM feed_rules WHERE rule_kind = 'FILTER') r ON f.feed_id = r.feed_id
