-- Minute bars with their log return against the minute just before.
-- uses: minute_bars
SELECT bar.*, ln(bar.close_price / earlier.close_price) AS log_return
FROM minute_bars AS bar
LEFT JOIN minute_bars AS earlier
    ON earlier.ticker = bar.ticker AND earlier.window_start = bar.window_start - INTERVAL 1 MINUTE
