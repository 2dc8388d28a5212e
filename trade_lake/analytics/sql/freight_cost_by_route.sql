-- Freight and insurance per transport and country of shipment.
SELECT
    medio_transporte, pais_procedenciadestino AS pais_nombre, count(*) AS items, sum(kilo_bruto) AS kilo_bruto,
    sum(fob_dolar) AS fob_usd, sum(flete_dolar) AS flete_usd, sum(seguro_dolar) AS seguro_usd,
    sum(flete_dolar) / sum(kilo_bruto) AS flete_per_kg, 100 * (flete_usd + seguro_usd) / fob_usd AS cost_pct
FROM imports WHERE kilo_bruto > 0 AND fob_dolar > 0 GROUP BY 1, 2
