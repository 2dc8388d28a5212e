-- The members of the seven one-column dimensions, numbered by name.
SELECT dim_name, clave AS valor, row_number() OVER (PARTITION BY dim_name ORDER BY clave)::INTEGER AS member_id
FROM line_members
WHERE dim_name IN (
    'dim_aduana', 'dim_canal', 'dim_regimen', 'dim_transporte', 'dim_umedida', 'dim_marca', 'dim_destino'
)
