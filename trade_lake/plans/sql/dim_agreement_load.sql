-- The trade agreements, numbered by name.
SELECT clave AS acuerdo_desc, row_number() OVER (ORDER BY clave)::INTEGER AS id_acuerdo
FROM line_members WHERE dim_name = 'dim_acuerdo'
