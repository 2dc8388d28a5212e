-- The items that lack a sub-item number below their highest.
SELECT
    despacho_cifrado, item, max(numero_subitem) AS highest_number,
    max(numero_subitem) - count(DISTINCT numero_subitem) AS missing_numbers,
    NOT bool_or(numero_subitem = 1) AS lacks_first
FROM lines WHERE despacho_cifrado IS NOT NULL AND item IS NOT NULL AND numero_subitem > 0
GROUP BY despacho_cifrado, item HAVING missing_numbers > 0
