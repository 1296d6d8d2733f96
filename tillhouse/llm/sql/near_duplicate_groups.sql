WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER ahead = 4 OR place = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles, min(one) AS component_id
FROM reached r GROUP BY doc_id
