-- Each month's items by the warehouse's rule and by the order of the raw files.
WITH sides AS (
    SELECT anio_mes, true AS gold, fob_dolar, iva_usd, NULL AS unrounded_vat FROM year_items
    UNION ALL
    SELECT anio_mes, false, l.fob_dolar, NULL, l.iva / nullif(l.cotizacion, 0)
    FROM lines l JOIN customs_lines r USING (line_id) WHERE l.archivo GLOB '2025_*.csv'
    QUALIFY row_number() OVER (PARTITION BY anio_mes, r.despacho_cifrado, r.item ORDER BY l.archivo, line_id) = 1
)
SELECT
    anio_mes,
    count(*) FILTER (gold) AS gold_items, count(*) FILTER (NOT gold) AS raw_items,
    gold_items - raw_items AS item_difference,
    sum(if(gold, fob_dolar, 0)) AS gold_fob, sum(if(NOT gold, fob_dolar, 0)) AS raw_fob,
    gold_fob - raw_fob AS fob_difference,
    coalesce(sum(iva_usd), 0) AS gold_vat, coalesce(sum(unrounded_vat), 0) AS raw_vat,
    item_difference = 0 AND fob_difference = 0 AS matches
FROM (SELECT printf('2025-%02d', range) AS anio_mes FROM range(1, 13)) LEFT JOIN sides USING (anio_mes)
GROUP BY anio_mes
