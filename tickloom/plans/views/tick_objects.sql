-- Tick messages as text. doc is set only where the payload is one JSON object.
-- uses: tick_log
SELECT *, CASE WHEN json_valid(raw_value) AND regexp_matches(raw_value, '^\s*\{') THEN raw_value END AS doc
FROM (
    SELECT
        *,
        decode(msg_key) AS ticker_key,
        decode(msg_value) AS raw_value
    FROM tick_log
)
