-- The five items with the most lines.
SELECT
    row_number() OVER (ORDER BY count(*) DESC, despacho_cifrado NULLS LAST, item NULLS LAST)::INTEGER AS position,
    despacho_cifrado AS despacho_id, item AS item_nro, count(*) AS cantidad_subitems,
    max(fob_dolar) AS fob_real, sum(fob_dolar) AS fob_inflado, if(fob_real > 0, fob_inflado / fob_real, 0) AS factor
FROM lines GROUP BY despacho_cifrado, item QUALIFY position <= 5
