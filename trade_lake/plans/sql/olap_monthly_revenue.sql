-- The item view's totals per official month.
SELECT
    year(oficializacion)::INTEGER AS anio, monthname(oficializacion) AS mes_nombre,
    sum(fob_dolar) AS total_fob, sum(iva) AS total_iva, count(*) AS cantidad_despachos
FROM viewed_items GROUP BY 1, 2
