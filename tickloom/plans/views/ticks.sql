-- Tick messages with their parsed fields.
-- Not for payloads that repeat a name: DuckDB takes the first value, whereas the last one counts.
-- uses: tick_objects
WITH fields AS (
    SELECT
        *,
        CASE
            WHEN json_type(doc, '$.ticker') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                THEN doc ->> '$.ticker'
        END AS ticker,
        CASE
            WHEN json_type(doc, '$.timestamp') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                THEN doc ->> '$.timestamp'
        END AS time_text,
        CASE
            WHEN json_type(doc, '$.volume') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> '$.volume' AS INTEGER)
        END AS volume,
        [
            CASE
                WHEN json_type(field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    OR (field ->> '$') IN ('NaN', 'Infinity', '-Infinity')
                        THEN TRY_CAST(field ->> '$' AS DOUBLE)
            END
            FOR field IN json_extract(doc, ['$.price', '$.high', '$.low', '$.open'])
        ] AS prices
    FROM tick_objects
),
timed AS (
    SELECT
        *,
        prices[1] AS price,
        prices[2] AS day_high,
        prices[3] AS day_low,
        prices[4] AS day_open,
        CASE
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                THEN TRY_CAST(time_text AS TIMESTAMP)
            WHEN regexp_full_match(
                time_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'
            )
                THEN make_timestamp(epoch_us(TRY_CAST(time_text AS TIMESTAMPTZ)))
        END AS event_time
    FROM fields
)
SELECT
    * EXCLUDE (prices),
    CASE WHEN event_time IS NOT NULL THEN TRY_CAST(left(time_text, 10) AS DATE) END AS trade_date,
    date_trunc('minute', event_time) AS window_start,
    coalesce(price > 0, false) AS is_valid,
    CASE
        WHEN abs(price) < 1e12
            THEN CAST(CAST(TRY_CAST(price AS DECIMAL(18, 6)) AS DECIMAL(38, 6)) * 1000000 AS BIGINT)
    END AS micros
FROM timed
