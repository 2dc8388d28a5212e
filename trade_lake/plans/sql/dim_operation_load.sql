-- The kinds of operation with their flags.
SELECT
    clave AS operacion_desc,
    row_number() OVER (ORDER BY clave)::INTEGER AS id_operacion,
    starts_with(clave, 'IMPORT') AS es_importacion,
    starts_with(clave, 'EXPORT') AS es_exportacion
FROM line_members WHERE dim_name = 'dim_operacion'
