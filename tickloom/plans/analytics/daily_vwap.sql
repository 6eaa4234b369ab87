-- Each symbol's daily volume-weighted average price, from its one-minute bars.
-- uses: minute_bars
SELECT
    ticker, trade_date,
    count(*) AS bar_count,
    CAST(sum(volume) AS BIGINT) AS total_volume,
    sum(CAST(cents AS HUGEINT) * volume) / nullif(sum(volume), 0) / 100 AS vwap
FROM minute_bars
GROUP BY ALL
