-- All pairs of symbols whose one-minute returns move strongly with or against each other.
-- uses: bar_returns
SELECT
    a.ticker AS ticker_a,
    b.ticker AS ticker_b,
    count(*) AS common_minutes,
    corr(a.log_return, b.log_return) AS correlation
FROM bar_returns AS a
JOIN bar_returns AS b ON a.window_start = b.window_start AND a.ticker < b.ticker
WHERE a.log_return IS NOT NULL AND b.log_return IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 20
    AND min(a.log_return) < max(a.log_return)
    AND min(b.log_return) < max(b.log_return)
    AND abs(correlation) >= 0.5
