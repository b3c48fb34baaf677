-- The words of each document, and where the key phrases of licences stand among them.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
),
following AS (
    SELECT doc_id, place, list(word) OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS four
    FROM numbered
),
places AS (
    SELECT doc_id, place,
           CASE WHEN four = ['under', 'the', 'mit', 'license'] THEN 'mit'
                WHEN four = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                WHEN four[:3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS label
    FROM following
    WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts
LEFT JOIN places USING (doc_id)
GROUP BY doc_id, len(words)
