-- Each agreement's share of its operation, those under one percent merged.
WITH agreements AS (
    SELECT
        operacion, coalesce(acuerdo, 'Sin Acuerdo') AS name, sum(fob_dolar) AS fob,
        sum(sum(fob_dolar)) OVER (PARTITION BY operacion) AS whole
    FROM year_items WHERE operacion IN ('IMPORTACION', 'EXPORTACION') GROUP BY 1, 2
)
SELECT operacion, name AS acuerdo, false AS is_other, fob AS fob_total, 100 * fob / whole AS pct
FROM agreements WHERE whole > 0 AND 100 * fob >= whole
UNION ALL
SELECT operacion, 'Otros acuerdos', true, sum(fob), 100 * sum(fob) / whole
FROM agreements WHERE whole > 0 AND 100 * fob < whole GROUP BY operacion, whole HAVING sum(fob) > 0
