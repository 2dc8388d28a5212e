-- The items whose sub-items miss the declared FOB.
SELECT
    despacho_cifrado, item, count(*) AS subitems,
    first(fob_dolar ORDER BY numero_subitem NULLS LAST) AS fob_usd,
    sum(cantidad_subitem::DECIMAL(20, 2) * precion_unitario_subitem) AS subitem_value,
    subitem_value - fob_usd AS difference
FROM first_copies WHERE despacho_cifrado IS NOT NULL AND item IS NOT NULL
GROUP BY despacho_cifrado, item HAVING abs(difference) > 1 AND 100 * abs(difference) > abs(fob_usd)
