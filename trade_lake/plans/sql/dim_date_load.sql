-- The days that occur in either date field.
SELECT
    replace(clave, '-', '')::INTEGER AS id_fecha,
    clave::DATE AS fecha,
    year(fecha)::INTEGER AS anio,
    month(fecha)::INTEGER AS mes_numero,
    monthname(fecha) AS mes_nombre,
    quarter(fecha)::INTEGER AS trimestre,
    left(clave, 7) AS anio_mes
FROM line_members WHERE dim_name = 'dim_fecha'
