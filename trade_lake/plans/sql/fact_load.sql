-- The fact with its keys shown as values. The load time cannot be stated and is left out.
SELECT
    line_id, line_id AS id_fact, strftime(oficializacion, '%Y%m%d')::INTEGER AS fecha_key,
    posicion, marca_item, uso, aduana, pais_origen, canal, operacion, regimen, medio_transporte, acuerdo,
    unidad_medida_estadistica,
    despacho_cifrado AS despacho_id, item AS item_nro, numero_subitem AS sub_item_nro, is_first AS es_primer_subitem,
    oficializacion, cancelacion, (cancelacion - oficializacion)::INTEGER AS dias_despacho,
    fob_dolar AS fob_usd, flete_dolar AS flete_usd, seguro_dolar AS seguro_usd, kilo_neto, kilo_bruto,
    cantidad_subitem AS sub_item_cantidad, precion_unitario_subitem AS sub_item_precio_un,
    ajuste_a_incluir AS ajuste_incluir, ajuste_a_deducir AS ajuste_deducir,
    iva AS impuesto_iva, derecho AS impuesto_derecho, isc AS impuesto_isc, renta AS anticipo_renta,
    cotizacion AS tasa_valoracion, iva_usd AS impuesto_iva_real_usd, 'BATCH_001' AS batch_id
FROM flagged_lines
