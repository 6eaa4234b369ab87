-- Dead letters with their decoded fields.
-- uses: letter_log
SELECT
    *,
    doc ->> '$.ticker' AS ticker,
    doc ->> '$.error' AS error_type,
    TRY_CAST(doc ->> '$.timestamp' AS TIMESTAMP) AS failed_at,
    CASE
        WHEN json_type(doc, '$.retry_count') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.retry_count' AS INTEGER)
    END AS retry_count,
    json_type(doc, '$.last_known_price') IS NOT DISTINCT FROM 'OBJECT' AS has_last_tick,
    TRY_CAST(doc ->> '$.last_known_price.timestamp' AS TIMESTAMP) AS last_time
FROM (
    SELECT *, CASE WHEN json_valid(decode(msg_value)) THEN decode(msg_value) END AS doc
    FROM letter_log
)
