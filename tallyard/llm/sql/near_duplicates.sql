WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingled AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 1], ' ') FOR i IN range(1, greatest(len(words), 2))]) AS shingle
    FROM worded WHERE len(words) > 0),
sized AS (SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingled USING (doc_id) GROUP BY doc_id),
overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common FROM shingled a JOIN shingled b USING (shingle) GROUP BY ALL),
linked AS (
    SELECT one, other FROM overlapping JOIN sized a ON a.doc_id = one JOIN sized b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)),
reached AS (
    SELECT doc_id, doc_id AS target FROM sized
    UNION SELECT doc_id, other FROM reached JOIN linked ON one = target)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sized JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
