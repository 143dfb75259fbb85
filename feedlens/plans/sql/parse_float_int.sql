-- The amount text as a 32-bit float and a 32-bit integer, NULL where it is neither.
WITH t AS (SELECT row_id, trim(amount_text, ' ') AS x FROM trade_feed)
SELECT row_id,
       CASE WHEN regexp_full_match(x, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(x AS FLOAT) END
           AS amount_float,
       CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS INTEGER) END AS amount_int
FROM t
