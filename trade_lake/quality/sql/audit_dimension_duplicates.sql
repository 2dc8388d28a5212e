-- The archived dimensions' repeated natural keys.
SELECT
    dim_name, coalesce(sum(copies), 0)::BIGINT AS members,
    count(*) FILTER (copies > 1) AS duplicate_keys, duplicate_keys = 0 AS ok
FROM unnest([
    'dim_operacion', 'dim_regimen', 'dim_aduana', 'dim_pais', 'dim_producto', 'dim_transporte', 'dim_marca'
]) d(dim_name)
LEFT JOIN (SELECT dim_name, count(*) AS copies FROM archive_dims GROUP BY dim_name, clave) USING (dim_name)
GROUP BY dim_name
