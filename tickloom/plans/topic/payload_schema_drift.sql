-- The fields and types that payloads carry each day, to catch what the fixed tick schema loses.
-- uses: tick_objects
WITH fields AS (
    SELECT
        CAST(broker_time AS DATE) AS broker_date,
        field.key AS field_name,
        max_by(field.type, field.id) AS written_type
    FROM tick_objects, json_each(doc) AS field
    GROUP BY topic, partition_no, offset_no, broker_date, field_name
)
SELECT
    broker_date, field_name,
    CASE
        WHEN written_type = 'VARCHAR' THEN 'string'
        WHEN written_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(written_type)
    END AS json_type,
    count(*) AS message_count,
    field_name IN ('ticker', 'price', 'high', 'low', 'open', 'volume', 'timestamp') AS is_declared
FROM fields
GROUP BY ALL
