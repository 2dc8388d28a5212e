-- The header fields on which an item's lines disagree. Values are wrapped so that null counts as one.
WITH cells AS (
    SELECT despacho_cifrado, item, is_first, field, [text] AS value
    FROM (
        SELECT despacho_cifrado, item, is_first, COLUMNS([
            'fob_dolar', 'iva', 'cotizacion', 'kilo_neto', 'kilo_bruto', 'oficializacion', 'posicion', 'pais_origen'
        ])::VARCHAR AS "\0"
        FROM flagged_lines WHERE despacho_cifrado IS NOT NULL AND item IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (despacho_cifrado, item, is_first))))
)
SELECT
    despacho_cifrado, item, field, count(DISTINCT c.value) AS distinct_values, count(*) AS lines,
    count(*) FILTER (c.value IS DISTINCT FROM f.value) AS differing_lines
FROM cells c JOIN (SELECT * FROM cells WHERE is_first) f USING (despacho_cifrado, item, field)
GROUP BY despacho_cifrado, item, field HAVING distinct_values > 1
