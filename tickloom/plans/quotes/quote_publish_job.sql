-- Publish each poll as a tick or as a dead letter with the last good tick, and decode both topics again.
-- uses: polls
SELECT
    'stock_prices' AS topic,
    ticker AS ticker_key,
    ticker,
    fetched_at AS event_time,
    c AS price,
    h AS day_high,
    l AS day_low,
    o AS day_open,
    0 AS volume,
    feed AS source_tag
FROM polls
WHERE NOT failed
UNION ALL BY NAME
SELECT
    'stock_prices_dead_letter' AS topic,
    ticker AS ticker_key,
    ticker,
    fetched_at AS event_time,
    feed || '_producer' AS source_tag,
    'ZeroPrice' AS error_type,
    'API returned zero price' AS error_message,
    3 AS retry_count,
    last_good.c AS last_price,
    last_good.fetched_at AS last_time
FROM polls
WHERE failed
