-- The year's totals over all lines and over first lines.
SELECT *, without_dedup / nullif(with_dedup, 0) AS factor
FROM (
    SELECT
        unnest(['rows', 'fob', 'vat']) AS metric,
        unnest([count(*), sum(fob_dolar), sum(iva_usd)]) AS without_dedup,
        unnest([
            count(*) FILTER (is_first), sum(fob_dolar) FILTER (is_first), sum(iva_usd) FILTER (is_first)
        ]) AS with_dedup
    FROM flagged_lines WHERE year(oficializacion) = 2025
)
