-- Each department's least record, without the load time.
SELECT dept_id, nullif(trim(COLUMNS(* EXCLUDE (dept_id)), ' '), '')
FROM (SELECT DISTINCT ON (dept_id) * FROM departments ORDER BY COLUMNS(*) NULLS LAST)
