-- January's totals from the raw lines, per scope.
SELECT
    scope, count(line_id) AS lines, count(*) FILTER (is_kept) AS items,
    coalesce(sum(raw_fob) FILTER (is_kept), 0)::DOUBLE AS fob_total,
    coalesce(sum(raw_iva / nullif(raw_rate, 0)) FILTER (is_kept), 0) AS iva_usd
FROM (VALUES ('ALL'), ('IMPORTACION'), ('EXPORTACION')) s(scope) LEFT JOIN january_lines USING (scope)
GROUP BY scope
