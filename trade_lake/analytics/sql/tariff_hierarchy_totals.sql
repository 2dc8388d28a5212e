-- Every leading stretch of an item's path; a parent's value is that of all its children.
WITH stretches AS (
    SELECT depth, list_slice([p.rubro, p.desc_capitulo, p.desc_partida, posicion], 1, depth) AS path, fob_dolar
    FROM (SELECT posicion, fob_dolar, unnest([0, 1, 2, 3, 4]) AS depth FROM imports) JOIN products p USING (posicion)
)
SELECT
    depth, path[1] AS rubro, path[2] AS desc_capitulo, path[3] AS desc_partida, path[4] AS posicion,
    count(*) AS items, sum(fob_dolar) AS fob_usd,
    if(depth > 0, 100 * sum(fob_dolar) / nullif(sum(sum(fob_dolar)) OVER siblings, 0), NULL) AS parent_share_pct
FROM stretches GROUP BY depth, path
WINDOW siblings AS (PARTITION BY depth, list_slice(path, 1, depth - 1))
