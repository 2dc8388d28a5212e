-- The year's items per destination code, with the texts of its only dictionary entry.
WITH entries AS (SELECT *, count(*) OVER (PARTITION BY cd) AS matches FROM (SELECT DISTINCT * FROM destinations))
SELECT
    destinacion,
    CASE WHEN cd IS NOT NULL THEN 'known' WHEN destinacion IN (SELECT cd FROM entries) THEN 'ambiguous'
        ELSE 'unknown' END AS status,
    descripcin AS descripcion_dest, suspensivo__definitivo__temporal AS tipo_regimen_base,
    import__export AS tipo_operacion_base, items, fob_usd
FROM (SELECT destinacion, count(*) AS items, sum(fob_dolar) AS fob_usd FROM year_items GROUP BY 1)
LEFT JOIN entries ON cd = destinacion AND matches = 1
