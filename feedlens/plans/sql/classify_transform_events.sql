-- Keyword report classify_transform_events: prefilter, first matching rule, extracted fields.
SELECT log_id,
       line_no,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[1], '') AS timestamp,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[2], '') AS thread,
       CASE
            WHEN regexp_matches(lower(line), 'filter processing completed') THEN 'FILTER_COMPLETED'
            WHEN regexp_matches(lower(line), 'initializing dataframe') THEN 'DATAFRAME_INIT'
            WHEN regexp_matches(lower(line), 'dmw') THEN 'DMW'
            WHEN regexp_matches(lower(line), 'transform') THEN 'TRANSFORMATION'
            WHEN regexp_matches(lower(line), 'filtercriteria|filter criteria') THEN 'FILTER_CRITERIA'
            WHEN regexp_matches(lower(line), 'aggregat') THEN 'AGGREGATION'
            WHEN regexp_matches(lower(line), 'generatedfeed|xml') THEN 'GENERATED_FEED_XML'
            ELSE 'OTHER_TRANSFORMATION_FILTER' END AS event_type,
       replace(line, '|', ' ') AS raw_log
FROM log_lines
WHERE regexp_matches(line, '(?i)(?:transformation|transform|dmw|filter|filtercriteria|filter criteria|aggregation|aggregate|generatedfeed|xml|mapping|rule|expression|Initializing DataFrame|filter processing completed)')
