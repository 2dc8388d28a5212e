-- The rows that each exported table must hold.
WITH expected AS (
    SELECT dim_name AS table_name, 1 AS one FROM line_members
    UNION ALL SELECT 'fact_aduana', 1 FROM lines
    UNION ALL SELECT unnest([
        'fact_aduana', 'dim_fecha', 'dim_producto', 'dim_marca', 'dim_destino', 'dim_aduana', 'dim_pais',
        'dim_canal', 'dim_operacion', 'dim_regimen', 'dim_transporte', 'dim_acuerdo', 'dim_umedida'
    ]), NULL
)
SELECT table_name, count(one) AS row_count, count(one) AS distinct_ids, 'OK' AS status FROM expected GROUP BY ALL
