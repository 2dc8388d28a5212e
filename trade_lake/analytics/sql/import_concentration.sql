-- ABC classes of the imported codes, and the concentration of their origins.
WITH origins AS (
    SELECT
        posicion, pais_origen, sum(fob_dolar) AS fob,
        sum(fob_dolar) / sum(sum(fob_dolar)) OVER (PARTITION BY posicion) AS share
    FROM imports WHERE fob_dolar > 0 AND posicion IS NOT NULL AND pais_origen IS NOT NULL GROUP BY 1, 2
),
codes AS (
    SELECT
        posicion, sum(fob) AS fob_usd, count(*) AS origins,
        first(pais_origen ORDER BY fob DESC, pais_origen) AS top_origin, sum(share * share) AS hhi,
        sum(sum(fob)) OVER (ORDER BY sum(fob) DESC, posicion) AS reached, sum(sum(fob)) OVER () AS whole
    FROM origins GROUP BY posicion
)
SELECT
    posicion, row_number() OVER (ORDER BY reached) AS position, fob_usd, 100 * reached / whole AS cumulative_pct,
    CASE WHEN reached - fob_usd < 0.8 * whole THEN 'A' WHEN reached - fob_usd < 0.95 * whole THEN 'B'
        ELSE 'C' END AS abc_class,
    origins, top_origin, hhi
FROM codes
