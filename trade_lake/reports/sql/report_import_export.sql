-- Items and FOB per kind of operation.
SELECT
    operacion, count(*) AS items, sum(fob_dolar) AS fob_total,
    100 * count(*) / sum(count(*)) OVER () AS items_pct,
    100 * sum(fob_dolar) / nullif(sum(sum(fob_dolar)) OVER (), 0) AS fob_pct
FROM year_items WHERE operacion IS NOT NULL GROUP BY operacion
