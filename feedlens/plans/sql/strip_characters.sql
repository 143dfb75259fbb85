-- Narratives without backslashes and double quotes.
SELECT row_id, replace(replace(narrative, '\', ''), '"', '') AS narrative_clean
FROM trade_feed
