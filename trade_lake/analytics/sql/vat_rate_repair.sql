-- The items without a rate, joined to the latest day that has one. VAT is divided in whole cents.
WITH prevailing AS (
    SELECT oficializacion AS rate_date, cotizacion AS rate
    FROM all_items WHERE cotizacion > 0 AND oficializacion IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY oficializacion ORDER BY count(*) DESC, cotizacion) = 1
)
SELECT
    line_id, oficializacion, iva, rate_date, rate,
    CAST(
        sign(iva) * (
            (20000 * abs(iva::DECIMAL(30, 2)) + 100 * rate::DECIMAL(30, 2))::HUGEINT
                // (200 * rate::DECIMAL(30, 2))::HUGEINT
        )::DECIMAL(30, 0) * 0.01 AS DECIMAL(18, 2)
    ) AS vat_usd
FROM (SELECT * FROM all_items WHERE cotizacion <= 0 AND oficializacion IS NOT NULL)
ASOF LEFT JOIN prevailing ON oficializacion >= rate_date
