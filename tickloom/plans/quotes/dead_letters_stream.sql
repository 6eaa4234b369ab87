-- Route a stream of polls with a restart every day, and return the dead letters it wrote.
-- uses: dead_letters_with_cause
SELECT *
FROM dead_letters_with_cause
