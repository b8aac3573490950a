-- A run starts on a day whose eve no contract covers, and holds the contracts up to the next such day.
WITH terms AS (
    SELECT supplier_id, start_date, ifnull(end_date, DATE 'infinity') AS last_day
    FROM clean_contracts
    WHERE contract_id IS NOT NULL AND supplier_id IS NOT NULL AND start_date <= last_day),
runs AS (
    SELECT *, lead(covered_from) OVER (PARTITION BY supplier_id ORDER BY covered_from) AS next_run
    FROM (SELECT DISTINCT supplier_id, start_date AS covered_from
          FROM terms this
          WHERE NOT EXISTS (FROM terms other
                            WHERE other.supplier_id = this.supplier_id
                              AND this.start_date - 1 BETWEEN other.start_date AND other.last_day)))
SELECT supplier_id, covered_from, nullif(max(last_day), DATE 'infinity') AS covered_to, count(*) AS contract_count,
       (max(next_run) - covered_to - 1)::INTEGER AS gap_days
FROM runs JOIN terms USING (supplier_id)
WHERE start_date >= covered_from AND start_date < ifnull(next_run, DATE 'infinity')
GROUP BY supplier_id, covered_from
