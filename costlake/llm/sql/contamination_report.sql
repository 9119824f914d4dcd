WITH item_words AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM item_words
    WHERE len(words) > 0
), steps AS (
    -- Each word together with the separators before it, so that their lengths add up to offsets.
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[\x00-\x2F\x3A-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS steps
    FROM documents
), words AS (
    SELECT doc_id, place, sum(length(step)) OVER in_order AS end_at, end_at - length(word) AS start_at,
        list(word) OVER (in_order ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT *, regexp_extract(step, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS word
        FROM (SELECT doc_id, unnest(steps) AS step, generate_subscripts(steps, 1) AS place FROM steps)
    )
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + windows.width)) AS place
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM words) AS candidates
    JOIN windows ON phrase = array_to_string(ahead[:candidates.width], ' ')
), runs AS (
    SELECT doc_id, count(*) AS n_hit, min(start_at) AS start_at, max(end_at) AS end_at
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
        FROM words SEMI JOIN hits USING (doc_id, place)
    )
    GROUP BY doc_id, run
)
SELECT doc_id, len(steps) AS n_words, coalesce(n_hit, 0)::BIGINT AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated,
    coalesce(spans, '') AS spans
FROM steps
LEFT JOIN (SELECT doc_id, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY ALL) USING (doc_id)
LEFT JOIN (
    SELECT doc_id, sum(n_hit) AS n_hit, string_agg(start_at || ':' || end_at, ',' ORDER BY start_at) AS spans
    FROM runs
    GROUP BY ALL
) USING (doc_id)
