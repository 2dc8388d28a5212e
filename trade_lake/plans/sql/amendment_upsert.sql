-- The lines after each sub-item's newest amendment was applied.
SELECT
    if(line_id IS NULL, 'amendment', 'line') AS source,
    coalesce(line_id, amendment_id) AS source_id,
    CASE
        WHEN line_id IS NOT NULL THEN 'kept'
        WHEN EXISTS (
            SELECT 1 FROM lines l
            WHERE l.despacho_cifrado = m.despacho_cifrado AND l.item = m.item
                AND l.numero_subitem IS NOT DISTINCT FROM m.numero_subitem
        ) THEN 'updated'
        ELSE 'inserted'
    END AS action,
    despacho_cifrado, item, numero_subitem, oficializacion, cancelacion, canal, fob_dolar, iva
FROM amended_lines m
