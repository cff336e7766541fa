-- Set sizes, components and link counts from the overlap of every pair that shares a word triple.
-- uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT doc_id, unnest([array_to_string(words[place:place + 2], ' ')
                               FOR place IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM document_words
        WHERE len(words) > 0
    )
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = own.doc_id) AS n_shingles,
       (SELECT min(other) FROM reached WHERE doc_id = own.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = own.doc_id) AS n_links
FROM documents own
