-- One row per declaration.
SELECT despacho_cifrado, operacion, aduana, oficializacion, sizes.* EXCLUDE (despacho_cifrado),
goods.* EXCLUDE (despacho_cifrado)
FROM headers
JOIN (
    SELECT despacho_cifrado, count(*) AS lines, count(DISTINCT archivo) AS files FROM lines GROUP BY 1
) sizes USING (despacho_cifrado)
JOIN (
    SELECT
        despacho_cifrado, count(*) AS items, count(DISTINCT posicion) AS tariff_codes,
        sum(fob_dolar) AS fob_usd, sum(total) AS taxes_local,
        first(posicion ORDER BY code_fob DESC, posicion) FILTER (posicion IS NOT NULL) AS main_posicion
    FROM (SELECT *, sum(fob_dolar) OVER (PARTITION BY despacho_cifrado, posicion) AS code_fob FROM all_items) GROUP BY 1
) goods USING (despacho_cifrado)
