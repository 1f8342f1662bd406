-- Every document with its words that lie in 13 words of a benchmark item, or in a shorter item.
WITH
worded AS (
    SELECT
        doc_id,
        item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
),
widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE item_id IS NOT NULL AND width > 0
),
passages AS (
    SELECT
        doc_id,
        CASE WHEN width = least(len(words), 13) THEN item_id::varchar END AS item,
        width,
        unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)])
            AS passage
    FROM worded JOIN widths ON width <= len(words)
),
hits AS (
    SELECT found.doc_id, wanted.item, unnest(range(found.start, found.start + found.width)) AS place
    FROM passages AS found JOIN passages AS wanted USING (passage)
    WHERE wanted.item IS NOT NULL
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
