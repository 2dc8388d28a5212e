-- Null and repeated ids per archived table.
WITH ids AS (
    SELECT 'fact_aduana' AS table_name, id_fact AS id, 1 AS one FROM archive_facts
    UNION ALL SELECT dim_name, member_id, 1 FROM archive_dims
    UNION ALL SELECT 'fact_aduana', NULL, NULL
)
SELECT
    table_name, count(one) AS row_count, count(one) - count(id) AS null_ids,
    count(DISTINCT id) FILTER (copies > 1) AS repeated_ids, count(id) - count(DISTINCT id) AS surplus_rows,
    row_count > 0 AND null_ids = 0 AND repeated_ids = 0 AS ok
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, id) AS copies FROM ids)
GROUP BY table_name
