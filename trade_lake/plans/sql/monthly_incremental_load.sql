-- The flagged lines are chosen from scratch after each file, and compared with those of the load before.
WITH files AS (
    SELECT archivo, row_number() OVER (ORDER BY min(line_id))::INTEGER AS load_order, count(*) AS lines_added
    FROM lines GROUP BY archivo
),
flagged AS (
    SELECT moment.load_order, l.fob_dolar, own.load_order AS came_with
    FROM lines l JOIN files own USING (archivo) JOIN files moment ON own.load_order <= moment.load_order
    QUALIFY row_number() OVER (
        PARTITION BY moment.load_order, despacho_cifrado, item ORDER BY numero_subitem NULLS LAST, line_id
    ) = 1
),
states AS (
    SELECT
        load_order, count(*) AS total_items, sum(fob_dolar) AS total_fob,
        count(*) FILTER (came_with = load_order) AS own_flags,
        count(*) - lag(count(*), 1, 0) OVER (ORDER BY load_order) AS items_added
    FROM flagged GROUP BY load_order
)
SELECT files.*, items_added, own_flags - items_added AS flags_moved, total_items, total_fob
FROM files JOIN states USING (load_order)
