-- The relations that the jobs' statements are written over; `lines` and `amendments` are typed already.
flagged_lines AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY despacho_cifrado, item ORDER BY numero_subitem NULLS LAST,
            line_id) = 1 AS is_first
    FROM lines
),
all_items AS (SELECT * FROM flagged_lines WHERE is_first),
year_items AS (SELECT * FROM all_items WHERE year(oficializacion) = 2025),
imports AS (SELECT * FROM year_items WHERE operacion = 'IMPORTACION'),
viewed_items AS (
    SELECT * FROM all_items WHERE oficializacion IS NOT NULL AND pais_origen IS NOT NULL AND aduana IS NOT NULL
),
first_copies AS (
    SELECT * FROM lines
    QUALIFY row_number() OVER (PARTITION BY despacho_cifrado, item, numero_subitem ORDER BY line_id) = 1
),
headers AS (
    SELECT * FROM lines WHERE despacho_cifrado IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY despacho_cifrado ORDER BY line_id) = 1
),
products AS (
    SELECT posicion, rubro, desc_capitulo, desc_partida, desc_posicion, mercaderia
    FROM lines WHERE posicion IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY posicion ORDER BY length(mercaderia) DESC NULLS LAST, line_id) = 1
),
line_members AS (
    SELECT DISTINCT split_part(dim_name, '__', 1) AS dim_name, clave
    FROM (
        SELECT
            aduana AS dim_aduana, canal AS dim_canal, regimen AS dim_regimen, medio_transporte AS dim_transporte,
            unidad_medida_estadistica AS dim_umedida, marca_item AS dim_marca, uso AS dim_destino,
            operacion AS dim_operacion, posicion AS dim_producto, acuerdo AS dim_acuerdo,
            pais_origen AS dim_pais, pais_procedenciadestino AS dim_pais__2,
            oficializacion::VARCHAR AS dim_fecha, cancelacion::VARCHAR AS dim_fecha__2
        FROM lines
    ) UNPIVOT (clave FOR dim_name IN (COLUMNS(*)))
),
newest_amendments AS (
    SELECT * FROM amendments WHERE despacho_cifrado IS NOT NULL AND item IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY despacho_cifrado, item, numero_subitem ORDER BY emitido DESC, amendment_id DESC
    ) = 1
),
amended_lines AS (
    SELECT l.* FROM lines l ANTI JOIN newest_amendments a
        ON l.despacho_cifrado = a.despacho_cifrado AND l.item = a.item
        AND l.numero_subitem IS NOT DISTINCT FROM a.numero_subitem
    UNION ALL BY NAME
    SELECT * FROM newest_amendments
),
january_lines AS (
    SELECT
        scope, l.*,
        row_number() OVER (PARTITION BY scope, r.despacho_cifrado, r.item ORDER BY l.archivo, l.line_id) = 1 AS is_kept,
        try_cast(replace(regexp_extract(
            COLUMNS('^raw_.*'), '^ *([+-]?([0-9]{1,13}([.,][0-9]*)?|[.,][0-9]+)) *$', 1
        ), ',', '.') AS DECIMAL(38, 18)) AS "\0"
    FROM lines l
    JOIN (
        SELECT line_id, despacho_cifrado, item, fob_dolar AS raw_fob, iva AS raw_iva, cotizacion AS raw_rate
        FROM customs_lines
    ) r ON l.line_id = r.line_id
    JOIN (VALUES ('ALL'), ('IMPORTACION'), ('EXPORTACION')) s(scope) ON scope IN ('ALL', l.operacion)
    WHERE l.archivo GLOB '2025_*.csv' AND l.anio_mes = '2025-01'
)
