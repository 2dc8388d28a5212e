-- Every declaration is tested against every day of the year.
SELECT
    aduana, fecha, count(*) FILTER (oficializacion = fecha) AS opened, count(*) FILTER (cancelacion = fecha) AS cleared,
    count(*) FILTER (oficializacion <= fecha AND (cancelacion IS NULL OR cancelacion > fecha)) AS open_at_end
FROM (
    SELECT aduana, oficializacion, cancelacion, DATE '2025-01-01' + unnest(range(365))::INTEGER AS fecha
    FROM headers
    WHERE aduana IS NOT NULL AND oficializacion IS NOT NULL AND (cancelacion IS NULL OR cancelacion >= oficializacion)
)
GROUP BY aduana, fecha
