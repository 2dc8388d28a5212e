-- Twelve months per section.
WITH sold AS (
    SELECT p.rubro, month(oficializacion) AS mes_numero, fob_dolar
    FROM year_items JOIN products p USING (posicion) WHERE p.rubro IS NOT NULL
),
months AS (
    SELECT rubro, mes_numero::INTEGER AS mes_numero, coalesce(sum(fob_dolar), 0) AS fob_usd
    FROM (SELECT rubro, unnest(range(1, 13)) AS mes_numero FROM (SELECT DISTINCT rubro FROM sold))
    LEFT JOIN sold USING (rubro, mes_numero) GROUP BY 1, 2
)
SELECT
    *,
    if(lag(fob_usd) OVER w > 0, 100 * (fob_usd - lag(fob_usd) OVER w) / lag(fob_usd) OVER w, NULL) AS growth_pct,
    (fob_usd + lag(fob_usd) OVER w + lag(fob_usd, 2) OVER w) / 3 AS mean_3_months,
    sum(fob_usd) OVER w AS year_to_date
FROM months WINDOW w AS (PARTITION BY rubro ORDER BY mes_numero)
