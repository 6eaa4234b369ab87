-- Groups of symbols that move together, so that related alerts can be read as one event.
-- uses: good_ticks, return_correlations
WITH RECURSIVE links AS (
    SELECT
        ticker_a AS ticker,
        ticker_b AS partner
    FROM return_correlations
    WHERE correlation > 0
    UNION ALL
    SELECT ticker_b, ticker_a
    FROM return_correlations
    WHERE correlation > 0
),
reachable AS (
    SELECT DISTINCT ticker, ticker AS member
    FROM good_ticks
    UNION
    SELECT reachable.ticker, partner
    FROM reachable
    JOIN links ON links.ticker = member
)
SELECT
    ticker,
    min(member) AS group_label,
    count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.ticker = reachable.ticker) AS link_count
FROM reachable
GROUP BY ticker
