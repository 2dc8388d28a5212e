-- The fact that a full load of the amended lines gives. Its ids are free, and left out.
SELECT
    if(line_id IS NULL, 'amendment', 'line') AS source, coalesce(line_id, amendment_id) AS source_id,
    strftime(oficializacion, '%Y%m%d')::INTEGER AS fecha_key,
    posicion, marca_item, uso, aduana, pais_origen, canal, operacion, regimen, medio_transporte, acuerdo,
    unidad_medida_estadistica, despacho_cifrado AS despacho_id, item AS item_nro, numero_subitem AS sub_item_nro,
    row_number() OVER (PARTITION BY despacho_cifrado, item ORDER BY numero_subitem NULLS LAST, source_id) = 1
        AS es_primer_subitem,
    oficializacion, cancelacion, (cancelacion - oficializacion)::INTEGER AS dias_despacho,
    fob_dolar AS fob_usd, flete_dolar AS flete_usd, seguro_dolar AS seguro_usd, kilo_neto, kilo_bruto,
    cantidad_subitem AS sub_item_cantidad, precion_unitario_subitem AS sub_item_precio_un,
    ajuste_a_incluir AS ajuste_incluir, ajuste_a_deducir AS ajuste_deducir,
    iva AS impuesto_iva, derecho AS impuesto_derecho, isc AS impuesto_isc, renta AS anticipo_renta,
    cotizacion AS tasa_valoracion, iva_usd AS impuesto_iva_real_usd
FROM amended_lines
