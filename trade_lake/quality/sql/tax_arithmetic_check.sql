-- The three rules, each applied to every item.
WITH rules AS (
    SELECT
        line_id, 'base_usd' AS rule, imponible_dolar AS declared,
        (fob_dolar + flete_dolar + seguro_dolar + ajuste_a_incluir - ajuste_a_deducir)::DECIMAL(38, 2) AS expected,
        0.05 AS allowance
    FROM all_items
    UNION ALL
    SELECT line_id, 'base_local', imponible_gs, round(imponible_dolar::DECIMAL(20, 2) * cotizacion, 2), cotizacion
    FROM all_items WHERE cotizacion > 0
    UNION ALL
    SELECT
        line_id, 'total', total,
        derecho + isc + servicio + renta + iva + coalesce(try_cast(replace(
            regexp_extract(otros, '^ *([+-]?([0-9]{1,13}([.,][0-9]*)?|[.,][0-9]+)) *$', 1), ',', '.'
        ) AS DECIMAL(18, 2)), 0),
        5
    FROM all_items
)
SELECT line_id, rule, declared::DECIMAL(38, 2) AS declared, expected
FROM rules WHERE abs(declared - expected) > allowance
