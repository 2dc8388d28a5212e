-- Every version of each amended sub-item.
SELECT
    amendment_id, despacho_cifrado, item, numero_subitem,
    (row_number() OVER versions)::INTEGER AS version,
    emitido AS valid_from,
    lead(emitido) OVER versions AS valid_to,
    lead(emitido) OVER versions IS NULL AS is_current,
    fob_dolar,
    (fob_dolar - lag(fob_dolar) OVER versions)::DECIMAL(38, 2) AS fob_change
FROM (SELECT DISTINCT * FROM amendments WHERE despacho_cifrado IS NOT NULL AND item IS NOT NULL)
WINDOW versions AS (PARTITION BY despacho_cifrado, item, numero_subitem ORDER BY emitido, amendment_id)
