WITH runs AS (SELECT DISTINCT run_id FROM audit_log WHERE run_id IS NOT NULL),
loads AS (SELECT * FROM audit_log WHERE run_id IS NOT NULL AND comp_nm IN ('DataPreProcessor', 'CorePreProcessor')),
parts AS (
  SELECT run_id, 'component_summary' AS report, sum(record_count) AS n FROM audit_log GROUP BY run_id, comp_nm, status
  UNION ALL SELECT run_id, 'run_recons', sum(record_count) FROM loads GROUP BY run_id, recon_id, cob_date
  UNION ALL SELECT run_id, 'run_scorecard', sum(record_count) FROM loads GROUP BY run_id, recon_id, cob_date
  UNION ALL SELECT run_id, 'file_type_breakdown', sum(record_count) FROM loads GROUP BY run_id, recon_id, file_type, status
  UNION ALL SELECT run_id, 'status_breakdown', sum(record_count) FROM loads GROUP BY run_id, recon_id, status),
reports AS (SELECT DISTINCT report FROM parts)
SELECT runs.run_id, reports.report, count(parts.run_id) AS row_count,
       CAST(coalesce(sum(parts.n), 0) AS BIGINT) AS total_record_count
FROM runs CROSS JOIN reports LEFT JOIN parts ON parts.run_id = runs.run_id AND parts.report = reports.report
GROUP BY ALL
