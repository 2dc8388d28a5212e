-- The first lines of the March file's items, with and without that file.
WITH items AS (
    SELECT
        despacho_cifrado, item,
        count(*) FILTER (archivo = '2025_MARZO.csv') AS lines_removed,
        first({id: line_id, fob: fob_dolar} ORDER BY numero_subitem NULLS LAST, line_id) AS earlier,
        first({id: line_id, fob: fob_dolar} ORDER BY numero_subitem NULLS LAST, line_id)
            FILTER (archivo <> '2025_MARZO.csv') AS later
    FROM lines GROUP BY ALL
)
SELECT
    despacho_cifrado, item, lines_removed, earlier.id AS old_line_id, later.id AS new_line_id,
    CASE WHEN later.id IS NULL THEN 'removed' WHEN later.id = earlier.id THEN 'kept' ELSE 'reflagged' END AS outcome,
    (coalesce(later.fob, 0) - earlier.fob)::DECIMAL(38, 2) AS fob_change
FROM items WHERE lines_removed > 0
