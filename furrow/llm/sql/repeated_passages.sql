-- What is left without the 13-word windows that an earlier document holds.
-- uses: document_words
WITH numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words
), windows AS (
    SELECT doc_id, generate_subscripts(runs, 1) AS place, unnest(runs) AS run
    FROM (
        SELECT doc_id, [array_to_string(words[place:place + 12], ' ')
                        FOR place IN range(1, len(words) - 11)] AS runs
        FROM document_words
    )
), shared AS (
    SELECT doc_id, place, min(doc_id) OVER same < doc_id AS is_later
    FROM windows
    WINDOW same AS (PARTITION BY run)
    QUALIFY min(doc_id) OVER same < max(doc_id) OVER same
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM shared WHERE is_later
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM numbered ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
), doubled AS (
    SELECT doc_id, size, unnest([hash(words[place:place + size - 1])
                                 FOR place IN places IF place + size - 1 <= len(words)]) AS run
    FROM (SELECT doc_id, list(place) AS places FROM shared GROUP BY doc_id)
    JOIN document_words USING (doc_id), (SELECT 13 << range AS size FROM range(20))
), longest AS (
    SELECT doc_id, max(size) AS size
    FROM (FROM doubled QUALIFY count(DISTINCT doc_id) OVER (PARTITION BY size, run) > 1)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256, coalesce(size, 0)::INTEGER AS longest_repeat
FROM document_words LEFT JOIN kept USING (doc_id) LEFT JOIN longest USING (doc_id)
