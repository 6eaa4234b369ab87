-- Keep the messages that silver rejects, with a reason, and log each so that the alarm can fire.
-- uses: ticks
SELECT
    topic, partition_no, offset_no, broker_time, ticker_key, raw_value,
    CASE
        WHEN coalesce(raw_value, '') = '' THEN 'no_payload'
        WHEN doc IS NULL THEN 'not_an_object'
        WHEN price IS NULL THEN 'price_missing'
        ELSE 'price_not_positive'
    END AS reason
FROM ticks
WHERE NOT is_valid
