-- The figures that the audit must find in a correctly loaded warehouse.
WITH days AS (SELECT clave::DATE AS day FROM line_members WHERE dim_name = 'dim_fecha')
SELECT
    count(*) AS staging_rows,
    count(*) AS fact_rows,
    count(*) - count(despacho_cifrado) AS null_despacho,
    count(*) - count(item) AS null_item,
    count(*) - count(COLUMNS([
        'oficializacion', 'posicion', 'marca_item', 'uso', 'aduana', 'pais_origen', 'canal', 'operacion', 'regimen',
        'medio_transporte', 'acuerdo', 'unidad_medida_estadistica'
    ])) AS "no_\0",
    0::BIGINT AS orphan_keys,
    0::BIGINT AS duplicate_members,
    0::BIGINT AS null_calendar_dates,
    (SELECT min(day) FROM days) AS min_fecha,
    (SELECT max(day) FROM days) AS max_fecha,
    (SELECT count(DISTINCT year(day)) FROM days) AS calendar_years,
    sum(ajuste_a_incluir) AS ajuste_incluir,
    sum(ajuste_a_deducir) AS ajuste_deducir,
    count(DISTINCT operacion) FILTER (starts_with(operacion, 'IMPORT')) AS import_operations,
    count(DISTINCT operacion) FILTER (starts_with(operacion, 'EXPORT')) AS export_operations,
    count(*) FILTER (fob_dolar > 0) AS positive_fob_rows,
    count(*) FILTER (is_first) AS first_lines,
    count(*) FILTER (is_first AND despacho_cifrado IS NOT NULL AND item IS NOT NULL) AS distinct_items,
    first_lines = distinct_items AS dedup_ok,
    sum(fob_dolar) FILTER (is_first) AS dedup_fob
FROM flagged_lines
