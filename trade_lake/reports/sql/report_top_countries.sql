-- The ten largest origins.
SELECT
    row_number() OVER (ORDER BY sum(fob_dolar) DESC, pais_origen)::INTEGER AS position,
    pais_origen AS pais_nombre,
    sum(fob_dolar) AS fob_total
FROM year_items WHERE pais_origen IS NOT NULL GROUP BY pais_origen QUALIFY position <= 10
