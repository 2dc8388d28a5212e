-- The archived fact's null keys.
SELECT key_name, null_rows, fact_rows
FROM (SELECT count(*) AS fact_rows, count(*) - count(COLUMNS('.*_key')) AS "\0" FROM archive_facts)
UNPIVOT (null_rows FOR key_name IN (COLUMNS('_key$')))
