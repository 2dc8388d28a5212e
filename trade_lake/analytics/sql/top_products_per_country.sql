-- The three largest codes of each origin.
SELECT
    pais_origen AS pais_nombre,
    row_number() OVER (PARTITION BY pais_origen ORDER BY sum(fob_dolar) DESC, posicion)::INTEGER AS position,
    posicion, sum(fob_dolar) AS fob_usd,
    100 * sum(fob_dolar) / nullif(sum(sum(fob_dolar)) OVER (PARTITION BY pais_origen), 0) AS country_share_pct
FROM imports WHERE pais_origen IS NOT NULL AND posicion IS NOT NULL GROUP BY pais_origen, posicion QUALIFY position <= 3
