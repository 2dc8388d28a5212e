-- Totals for all sixteen combinations of the filters.
SELECT
    grouping(anio_mes, operacion, aduana, pais_origen)::INTEGER AS rolled_up, anio_mes, operacion, aduana, pais_origen,
    count(*) AS items, sum(fob_dolar) AS fob_usd, coalesce(sum(iva_usd), 0) AS vat_usd
FROM year_items GROUP BY CUBE (anio_mes, operacion, aduana, pais_origen) HAVING count(*) > 0
