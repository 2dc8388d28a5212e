-- The rows of a raw table with their source fields typed.
SELECT
    *,
    CAST(
        sign(iva) * sign(cotizacion)
        * ((200 * abs((iva::DECIMAL(30, 2) * 100)::HUGEINT) + abs((cotizacion::DECIMAL(30, 2) * 100)::HUGEINT))
            // nullif(2 * abs((cotizacion::DECIMAL(30, 2) * 100)::HUGEINT), 0))::DECIMAL(30, 0) * 0.01
        AS DECIMAL(18, 2)
    ) AS iva_usd,
    strftime(oficializacion, '%Y-%m') AS anio_mes
FROM (
    SELECT
        COLUMNS(lambda name: NOT list_contains([{amounts}, {dates}, {numbers}, {countries}, 'mercaderia', 'acuerdo'],
            name)),
        coalesce(try_cast(replace(regexp_extract(
            COLUMNS([{cents}]), '^ *([+-]?([0-9]{{1,13}}([.,][0-9]*)?|[.,][0-9]+)) *$', 1
        ), ',', '.') AS DECIMAL(18, 2)), 0) AS "\0",
        coalesce(try_cast(replace(regexp_extract(
            precion_unitario_subitem, '^ *([+-]?([0-9]{{1,13}}([.,][0-9]*)?|[.,][0-9]+)) *$', 1
        ), ',', '.') AS DECIMAL(18, 4)), 0) AS precion_unitario_subitem,
        try_strptime(
            regexp_extract(replace(COLUMNS([{dates}]), '/0000', '/'), '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$'),
            '%d/%m/%Y'
        )::DATE AS "\0",
        try_cast(regexp_extract(COLUMNS([{numbers}]), '^[0-9]{{1,9}}$') AS INTEGER) AS "\0",
        replace(regexp_replace(
            regexp_replace(COLUMNS([{countries}]), '(?s)^.* - ', ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        ), 'ESPA\A', 'ESPAÑA') AS "\0",
        left(mercaderia, 50) AS mercaderia,
        if(upper(acuerdo) = 'SIN ACUERDO', 'Sin Acuerdo', acuerdo) AS acuerdo
    FROM {source}
)
