-- Imports and exports per partner country.
SELECT
    CASE operacion WHEN 'IMPORTACION' THEN pais_origen
        WHEN 'EXPORTACION' THEN pais_procedenciadestino END AS pais_nombre,
    sum(if(operacion = 'IMPORTACION', fob_dolar, 0)) AS imports_usd,
    sum(if(operacion = 'EXPORTACION', fob_dolar, 0)) AS exports_usd,
    exports_usd - imports_usd AS balance_usd,
    if(imports_usd > 0, 100 * exports_usd / imports_usd, NULL) AS coverage_pct
FROM year_items WHERE pais_nombre IS NOT NULL GROUP BY pais_nombre
