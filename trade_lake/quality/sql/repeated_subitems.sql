-- The sub-items on several lines; the lines' raw texts are compared in full.
SELECT
    despacho_cifrado, item, numero_subitem, count(*) AS copies, count(DISTINCT archivo) AS files,
    min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(DISTINCT texts) > 1 AS changed
FROM lines
JOIN (SELECT line_id, [*COLUMNS(* EXCLUDE (line_id, archivo, anio, mes))] AS texts FROM customs_lines) USING (line_id)
WHERE despacho_cifrado IS NOT NULL AND item IS NOT NULL
GROUP BY despacho_cifrado, item, numero_subitem HAVING copies > 1
