-- FOB per official month.
SELECT
    2025 AS anio, month(oficializacion)::INTEGER AS mes_numero, monthname(oficializacion) AS mes_nombre, anio_mes,
    sum(fob_dolar) AS fob_total
FROM year_items GROUP BY 2, 3, 4
