-- Lines and items per file and official month.
SELECT
    archivo, anio_mes, count(*) AS lines, count(*) FILTER (is_first) AS items,
    sum(if(is_first, fob_dolar, 0)) AS fob_usd,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY anio_mes) AS month_share_pct
FROM flagged_lines GROUP BY archivo, anio_mes
