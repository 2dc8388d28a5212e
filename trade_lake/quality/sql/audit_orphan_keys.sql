-- The archived fact's keys without a member.
WITH orphans AS (
    SELECT key_name, id FROM archive_facts UNPIVOT (id FOR key_name IN (COLUMNS('_key$')))
    WHERE NOT EXISTS (SELECT 1 FROM archive_dims WHERE member_id = id AND dim_name = 'dim_' || left(key_name, -4))
)
SELECT
    subject || '_key' AS key_name, 'dim_' || subject AS dim_name,
    count(id) AS orphan_rows, count(DISTINCT id) AS orphan_values, count(id) = 0 AS ok
FROM unnest(['fecha', 'producto', 'aduana', 'pais', 'operacion', 'regimen', 'transporte', 'marca']) s(subject)
LEFT JOIN orphans o ON o.key_name = subject || '_key'
GROUP BY subject
