-- Stored and incoming members; the new ones are numbered by name after the highest stored id.
WITH stored AS (
    SELECT dim_name, clave, min(member_id) AS stored_id FROM archive_dims
    WHERE member_id IS NOT NULL AND clave IS NOT NULL GROUP BY ALL
),
matched AS (
    SELECT dim_name, clave, if(stored_id IS NULL, 'new', if(incoming, 'matched', 'retained')) AS status, stored_id
    FROM stored FULL JOIN (SELECT *, true AS incoming FROM line_members) USING (dim_name, clave)
    WHERE dim_name IN ('dim_aduana', 'dim_marca', 'dim_producto', 'dim_pais')
)
SELECT
    *,
    coalesce(
        stored_id,
        (SELECT greatest(max(member_id), 0) FROM archive_dims a WHERE a.dim_name = m.dim_name)
        + row_number() OVER (PARTITION BY dim_name, status ORDER BY clave)
    ) AS member_id
FROM matched m
