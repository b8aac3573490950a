-- Two cores are one edit apart if their common start and common end together miss one letter of the longer.
WITH cores AS (
    SELECT supplier_id, inn,
           string_split(array_to_string([word FOR word IN regexp_extract_all(lower(supplier_name), '[\pL\p{Nd}]+')
                                         IF word NOT IN ('ооо', 'ао', 'пао', 'зао', 'нпо')], ''), '') AS core
    FROM clean_suppliers
    WHERE len(core) >= 6),
ends AS (SELECT *, list_reverse(core) AS backwards, unnest([core[:2], core[-3:]]) AS either_end FROM cores)
SELECT DISTINCT a.supplier_id AS supplier_a, b.supplier_id AS supplier_b, (a.core <> b.core)::INTEGER AS distance,
       ifnull(a.inn = b.inn, false) AS same_inn
FROM ends a JOIN ends b USING (either_end)
WHERE a.supplier_id < b.supplier_id AND abs(len(a.core) - len(b.core)) <= 1
  AND (a.core = b.core
       OR list_position([p[1] IS DISTINCT FROM p[2] FOR p IN list_zip(a.core, b.core)], true)
        + list_position([p[1] IS DISTINCT FROM p[2] FOR p IN list_zip(a.backwards, b.backwards)], true)
        > greatest(len(a.core), len(b.core)))
