WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
worded AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        is_item,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
lengths AS (
    SELECT DISTINCT least(len(words), 13) AS length FROM worded WHERE is_item AND len(words) > 0
),
placed AS (
    SELECT row_no, is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
),
windows AS (
    SELECT
        row_no,
        is_item,
        id,
        place,
        length,
        string_agg(word, ' ') OVER (
            PARTITION BY row_no, length ORDER BY place ROWS BETWEEN CURRENT ROW AND length - 1 FOLLOWING
        ) AS passage
    FROM placed
    JOIN lengths ON NOT is_item OR length = least(n_words, 13)
    QUALIFY place + length - 1 <= n_words
),
covered AS (
    SELECT doc.row_no, item.id AS item_id, unnest(range(doc.place, doc.place + doc.length)) AS place
    FROM windows AS doc
    JOIN windows AS item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
),
hits AS (
    SELECT
        row_no,
        count(DISTINCT place) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM covered
    GROUP BY row_no
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded
LEFT JOIN hits USING (row_no)
WHERE NOT is_item
