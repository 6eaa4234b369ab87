-- The leading gold bars in time order.
-- uses: gold_bars_batch
SELECT CAST(row_number() OVER (ORDER BY window_start, ticker NULLS FIRST) AS INTEGER) AS bar_no, *
FROM gold_bars_batch
QUALIFY bar_no <= 20
