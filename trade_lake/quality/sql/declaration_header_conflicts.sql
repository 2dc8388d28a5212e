-- The fields on which a declaration's lines disagree. Values are wrapped so that null counts as one.
WITH cells AS (
    SELECT
        despacho_cifrado, field, text,
        first_value(text) OVER (PARTITION BY despacho_cifrado, field ORDER BY line_id) AS earliest
    FROM (
        SELECT
            despacho_cifrado, line_id,
            COLUMNS(['oficializacion', 'cancelacion', 'aduana', 'operacion', 'canal'])::VARCHAR AS "\0"
        FROM lines WHERE despacho_cifrado IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (despacho_cifrado, line_id))))
)
SELECT
    despacho_cifrado, field, count(DISTINCT [text]) AS distinct_values, count(*) AS lines, earliest AS first_value,
    count(*) FILTER (text IS DISTINCT FROM earliest) AS differing_lines
FROM cells
GROUP BY despacho_cifrado, field, earliest HAVING distinct_values > 1
