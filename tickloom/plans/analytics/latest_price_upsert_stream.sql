-- A dashboard table with each symbol's newest price, kept by a stream across a restart.
-- uses: good_ticks
SELECT
    ticker, event_time, price, day_high, day_low,
    price - day_open AS change_from_open,
    count(*) OVER (PARTITION BY ticker) AS tick_count
FROM good_ticks
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY event_time DESC, tick_id DESC) = 1
