-- The feed's amount text parsed as a double and as a 64-bit integer.
SELECT row_id,
       CASE WHEN regexp_full_match(trim(amount_text), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(trim(amount_text) AS DOUBLE) END AS amount_double,
       CASE WHEN regexp_full_match(trim(amount_text), '[+-]?\d+')
            THEN TRY_CAST(trim(amount_text) AS BIGINT) END AS amount_long
FROM trade_feed
