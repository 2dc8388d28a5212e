-- The tariff codes with the texts of their product lines.
SELECT posicion AS posicion_ncm, row_number() OVER (ORDER BY posicion)::INTEGER AS id_producto, * EXCLUDE (posicion)
FROM products
