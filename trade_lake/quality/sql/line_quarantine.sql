-- The lines with at least one fault.
SELECT
    line_id, archivo,
    despacho_cifrado IS NULL AS no_declaration, item IS NULL AS no_item, oficializacion IS NULL AS no_date,
    cotizacion <= 0 AS bad_rate, coalesce(cancelacion < oficializacion, false) AS cleared_too_early
FROM lines WHERE no_declaration OR no_item OR no_date OR bad_rate OR cleared_too_early
