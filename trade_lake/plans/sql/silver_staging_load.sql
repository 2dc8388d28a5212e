-- Every line, typed, with its amounts unrounded.
SELECT
    COLUMNS(l.* EXCLUDE (
        cotizacion, cantidad_estadistica, kilo_neto, kilo_bruto, fob_dolar, flete_dolar, seguro_dolar,
        imponible_dolar, imponible_gs, ajuste_a_incluir, ajuste_a_deducir, cantidad_subitem,
        precion_unitario_subitem, derecho, isc, servicio, renta, iva, total, acuerdo, iva_usd, anio_mes
    )),
    unrounded.* EXCLUDE (line_id)
FROM lines l
JOIN (
    SELECT
        line_id,
        acuerdo,
        coalesce(try_cast(replace(regexp_extract(
            COLUMNS([
                'cotizacion', 'cantidad_estadistica', 'kilo_neto', 'kilo_bruto', 'fob_dolar', 'flete_dolar',
                'seguro_dolar', 'imponible_dolar', 'imponible_gs', 'ajuste_a_incluir', 'ajuste_a_deducir',
                'cantidad_subitem', 'precion_unitario_subitem', 'derecho', 'isc', 'servicio', 'renta', 'iva', 'total'
            ]),
            '^ *([+-]?([0-9]{1,13}([.,][0-9]*)?|[.,][0-9]+)) *$', 1
        ), ',', '.') AS DOUBLE), 0) AS "\0"
    FROM customs_lines
) unrounded USING (line_id)
