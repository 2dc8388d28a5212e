-- Every typed field of every line, judged on its own.
WITH texts AS (
    SELECT
        archivo, field, text,
        field IN ('oficializacion', 'cancelacion') AS is_date, field IN ('item', 'numero_subitem') AS is_number
    FROM customs_lines UNPIVOT INCLUDE NULLS (text FOR field IN (
        oficializacion, cancelacion, item, numero_subitem, cotizacion, cantidad_estadistica, kilo_neto, kilo_bruto,
        fob_dolar, flete_dolar, seguro_dolar, imponible_dolar, imponible_gs, ajuste_a_incluir, ajuste_a_deducir,
        cantidad_subitem, precion_unitario_subitem, derecho, isc, servicio, renta, iva, total
    ))
),
judged AS (
    SELECT
        *,
        CASE
            WHEN is_date THEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') AND NOT ends_with(text, '0000')
                AND try_strptime(text, '%d/%m/%Y') IS NOT NULL
            WHEN is_number THEN regexp_full_match(text, '\d{1,9}')
            ELSE regexp_full_match(text, ' *[+-]?\d{0,13}([.,]\d*)? *') AND regexp_matches(text, '\d')
        END AS ok,
        if(ok AND NOT is_date AND NOT is_number, try_cast(replace(text, ',', '.') AS DOUBLE), NULL) AS amount
    FROM texts
)
SELECT
    archivo, field, count(*) - count(text) AS missing, count(text) FILTER (NOT ok) AS unreadable,
    count(*) FILTER (ok) AS readable, count(*) FILTER (amount = 0) AS zeros, count(*) FILTER (amount < 0) AS negatives
FROM judged GROUP BY archivo, field
