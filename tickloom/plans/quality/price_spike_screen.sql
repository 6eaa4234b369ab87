-- Wrong prices, such as misplaced decimal points, that pass validation because they are positive.
-- uses: good_ticks
WITH around AS (
    SELECT
        tick_id, ticker, event_time, price,
        list_sort(
            list(price) OVER (
                PARTITION BY ticker ORDER BY event_time, tick_id ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
            )
        ) AS prices
    FROM (SELECT DISTINCT * FROM good_ticks)
)
SELECT
    * EXCLUDE (prices),
    (prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) / 2 AS local_median,
    price / local_median AS price_ratio
FROM around
WHERE len(prices) >= 5 AND abs(price - local_median) > 0.1 * local_median
