-- Add the vendor and currency to a live silver table without rewriting it. Older rows read them as null.
-- uses: ticks
SELECT
    ticker, price, day_high, day_low, day_open, volume, time_text, trade_date,
    CASE WHEN broker_time >= TIMESTAMP '2025-03-12' THEN doc ->> '$.source' END AS source_tag,
    CASE WHEN broker_time >= TIMESTAMP '2025-03-12' THEN doc ->> '$.currency' END AS currency
FROM ticks
WHERE is_valid
