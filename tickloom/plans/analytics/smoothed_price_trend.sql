-- Fast and slow exponential moving averages over each symbol's whole history.
-- uses: minute_bars
SELECT
    ticker, window_start, close_price,
    list_reduce(closes, lambda average, price: 2 / 13 * price + 11 / 13 * average) AS fast_avg,
    list_reduce(closes, lambda average, price: 2 / 27 * price + 25 / 27 * average) AS slow_avg
FROM (
    SELECT *, list(close_price) OVER (PARTITION BY ticker ORDER BY window_start) AS closes
    FROM minute_bars
)
