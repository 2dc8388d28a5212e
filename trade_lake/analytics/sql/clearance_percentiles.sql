-- Percentiles read from each group's sorted days.
WITH sorted AS (
    SELECT aduana, canal, count(*) AS items, list_sort(list((cancelacion - oficializacion)::INTEGER)) AS days
    FROM year_items WHERE cancelacion > oficializacion GROUP BY 1, 2
)
SELECT
    aduana, canal, items, days[ceil(0.5 * items)::BIGINT] AS p50_days, days[ceil(0.9 * items)::BIGINT] AS p90_days,
    days[ceil(0.99 * items)::BIGINT] AS p99_days, days[-1] AS max_days
FROM sorted
