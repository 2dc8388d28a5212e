-- The last quarter per origin, in the archived load and in the lines.
WITH sides AS (
    SELECT
        (SELECT min(clave) FROM archive_dims WHERE dim_name = 'dim_pais' AND member_id = pais_key) AS pais_nombre,
        coalesce(fob_usd, 0) AS earlier, 0 AS later
    FROM (SELECT DISTINCT * FROM archive_facts)
    WHERE es_primer_subitem AND year(oficializacion) = 2024 AND quarter(oficializacion) = 4
    UNION ALL
    SELECT pais_origen, 0, fob_dolar FROM year_items WHERE quarter(oficializacion) = 4
)
SELECT
    pais_nombre, sum(earlier) AS fob_2024, sum(later) AS fob_2025,
    if(fob_2024 > 0, 100 * (fob_2025 - fob_2024) / fob_2024, NULL) AS growth_pct
FROM sides WHERE pais_nombre IS NOT NULL GROUP BY pais_nombre
