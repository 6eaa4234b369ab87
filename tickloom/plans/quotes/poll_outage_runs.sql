-- Every run of failed polls per symbol, with the published prices on either side.
-- uses: polls
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY ticker ORDER BY fetched_at, poll_id) AS place,
        row_number() OVER (PARTITION BY ticker, failed ORDER BY fetched_at, poll_id) AS place_in_kind
    FROM polls
),
runs AS (
    SELECT
        min_by(poll_id, place) AS first_poll_id,
        ticker,
        min(fetched_at) AS first_failure,
        max(fetched_at) AS last_failure,
        count(*) AS poll_count,
        count(error_type) AS error_count,
        min(place) AS first_place,
        max(place) AS last_place
    FROM numbered
    WHERE failed
    GROUP BY ticker, place - place_in_kind
)
SELECT
    runs.* EXCLUDE (first_place, last_place),
    earlier.c AS price_before,
    later.c AS price_after,
    later.fetched_at AS recovered_at
FROM runs
LEFT JOIN numbered AS earlier ON earlier.ticker = runs.ticker AND earlier.place = first_place - 1
LEFT JOIN numbered AS later ON later.ticker = runs.ticker AND later.place = last_place + 1
