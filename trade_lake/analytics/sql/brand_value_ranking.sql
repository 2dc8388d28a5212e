-- All imported brands by the value of their sub-items.
SELECT *, rank() OVER (ORDER BY value_usd DESC) AS value_rank
FROM (
    SELECT
        coalesce(sub_item_marca, marca_item) AS marca, count(*) AS subitems,
        count(DISTINCT despacho_cifrado) AS declarations,
        sum(cantidad_subitem::DECIMAL(20, 2) * precion_unitario_subitem) AS value_usd
    FROM first_copies WHERE year(oficializacion) = 2025 AND operacion = 'IMPORTACION' AND marca IS NOT NULL
    GROUP BY marca
)
