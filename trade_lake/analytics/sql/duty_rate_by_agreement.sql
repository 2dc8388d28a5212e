-- The duty rate per section and agreement.
WITH rates AS (
    SELECT
        p.rubro, coalesce(acuerdo, 'Sin Acuerdo') AS acuerdo, count(*) AS items,
        sum(imponible_gs) AS base_local, sum(derecho) AS duty_local, 100 * duty_local / base_local AS rate_pct
    FROM imports JOIN products p USING (posicion) WHERE imponible_gs > 0 AND p.rubro IS NOT NULL GROUP BY 1, 2
)
SELECT r.*, g.rate_pct AS general_rate_pct
FROM rates r LEFT JOIN rates g ON g.rubro = r.rubro AND g.acuerdo = 'Sin Acuerdo'
