-- One row per item with a date, an origin and an office.
SELECT
    line_id, line_id AS id_fact, year(oficializacion)::INTEGER AS anio, monthname(oficializacion) AS mes_nombre,
    pais_origen AS origen, aduana, fob_dolar AS fob_usd, iva AS impuesto_iva, kilo_neto
FROM viewed_items
