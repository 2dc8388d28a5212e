-- Each day's most frequent exchange rate, and the items that differ from it.
WITH prevailing AS (
    SELECT oficializacion, cotizacion AS rate FROM all_items WHERE cotizacion > 0 GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY oficializacion ORDER BY count(*) DESC, cotizacion) = 1
)
SELECT
    oficializacion, rate,
    min(cotizacion) FILTER (cotizacion > 0) AS lowest_rate,
    max(cotizacion) FILTER (cotizacion > 0) AS highest_rate,
    count(*) AS items,
    count(*) FILTER (cotizacion > 0 AND cotizacion <> rate) AS other_rate_items,
    count(*) FILTER (cotizacion <= 0) AS unrated_items
FROM all_items LEFT JOIN prevailing USING (oficializacion) WHERE oficializacion IS NOT NULL GROUP BY 1, 2
