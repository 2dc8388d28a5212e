-- Monthly items and FOB, with first lines chosen anew among the amended lines.
WITH sides AS (
    SELECT false AS amended, anio_mes, fob_dolar FROM all_items
    UNION ALL
    SELECT true, anio_mes, fob_dolar FROM amended_lines
    QUALIFY row_number() OVER (PARTITION BY despacho_cifrado, item ORDER BY numero_subitem NULLS LAST, line_id) = 1
)
SELECT
    anio_mes,
    count(*) FILTER (NOT amended) AS items_before,
    count(*) FILTER (amended) AS items_after,
    sum(if(amended, 0, fob_dolar)) AS fob_before,
    sum(if(amended, fob_dolar, 0)) AS fob_after,
    sum(if(amended, fob_dolar, -fob_dolar)) AS fob_change
FROM sides GROUP BY anio_mes
