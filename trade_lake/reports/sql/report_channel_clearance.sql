-- Items and days to clearance per channel.
SELECT
    canal,
    CASE canal WHEN 'V' THEN 'Verde' WHEN 'N' THEN 'Naranja' WHEN 'R' THEN 'Rojo' END AS nombre,
    count(*) AS cantidad, avg(days) AS dias_promedio, min(days) AS dias_min, max(days) AS dias_max,
    (round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10)::DECIMAL(4, 1) AS pct
FROM (SELECT canal, (cancelacion - oficializacion)::INTEGER AS days FROM year_items)
WHERE days > 0 GROUP BY canal
