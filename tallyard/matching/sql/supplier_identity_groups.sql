WITH RECURSIVE numbers AS (
    SELECT supplier_id, 'inn' AS register, trim(inn, ' ') AS number FROM suppliers
    UNION SELECT supplier_id, 'ogrn', trim(ogrn, ' ') FROM suppliers),
links AS (
    SELECT DISTINCT one.supplier_id AS one_end, other.supplier_id AS other_end
    FROM numbers one JOIN numbers other USING (register, number)
    WHERE replace(number, '0', '') <> ''),
reached (supplier_id, member) AS (
    SELECT supplier_id, supplier_id FROM suppliers WHERE supplier_id IS NOT NULL
    UNION SELECT supplier_id, other_end FROM reached JOIN links ON one_end = member)
SELECT supplier_id, min(member) AS group_id, count(member) AS group_size,
       ifnull(sum(spend), 0)::DECIMAL(28,2) AS group_amount
FROM reached LEFT JOIN (SELECT supplier_id AS member, sum(amount) AS spend FROM typed_lines GROUP BY ALL) USING (member)
GROUP BY ALL
