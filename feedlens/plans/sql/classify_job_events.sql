-- Keyword report classify_job_events: prefilter, first matching rule, extracted fields.
SELECT log_id,
       line_no,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[1], '') AS timestamp,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[2], '') AS thread,
       CASE
            WHEN regexp_matches(lower(line), 'job.*start|starting.*job|got job') THEN 'SPARK_JOB_STARTED'
            WHEN regexp_matches(lower(line), 'job.*finish|finished.*job') THEN 'SPARK_JOB_FINISHED'
            WHEN regexp_matches(lower(line), 'stage.*submit|submitting.*stage') THEN 'STAGE_SUBMITTED'
            WHEN regexp_matches(lower(line), 'stage.*finish|finished.*stage') THEN 'STAGE_FINISHED'
            WHEN regexp_matches(lower(line), 'dagscheduler') THEN 'DAGSCHEDULER'
            ELSE 'SPARK_OTHER' END AS spark_event_type,
       replace(line, '|', ' ') AS raw_log
FROM log_lines
WHERE regexp_matches(line, '(?i)(?:DAGScheduler|Job|Stage|SparkContext|SQLExecution|executor|task)')
