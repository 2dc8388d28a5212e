-- The six panels, each computed on its own.
WITH rankings AS (
    SELECT *, row_number() OVER (PARTITION BY panel ORDER BY fob DESC, name)::INTEGER AS position
    FROM (
        SELECT 'country' AS panel, pais_origen AS name, sum(fob_dolar) AS fob FROM year_items GROUP BY 2
        UNION ALL SELECT 'office', aduana, sum(fob_dolar) FROM year_items GROUP BY 2
        UNION ALL SELECT 'product', p.mercaderia, sum(fob_dolar) FROM year_items JOIN products p USING (posicion)
        GROUP BY 2
    )
    WHERE name IS NOT NULL QUALIFY position <= if(panel = 'country', 10, 5)
)
SELECT
    panel, position,
    if(panel = 'product' AND length(name) > 40, left(name, 40) || '...', name) AS label,
    fob AS value_usd,
    if(panel = 'office', 100 * fob / nullif(sum(fob) OVER (PARTITION BY panel), 0), NULL) AS share_pct
FROM rankings
UNION ALL SELECT 'month', month(oficializacion)::INTEGER, anio_mes, sum(fob_dolar), NULL FROM year_items GROUP BY 2, 3
UNION ALL SELECT 'fob', 1, NULL, sum(fob_dolar), NULL FROM year_items
UNION ALL SELECT 'vat', 1, NULL, sum(iva_usd), NULL FROM year_items
