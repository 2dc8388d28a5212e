-- The countries of both country fields, numbered by name.
SELECT clave AS pais_nombre, row_number() OVER (ORDER BY clave)::INTEGER AS id_pais
FROM line_members WHERE dim_name = 'dim_pais'
