-- The messages of both topics.
-- uses: tick_log, letter_log
SELECT *
FROM tick_log
UNION ALL BY NAME
SELECT *
FROM letter_log
