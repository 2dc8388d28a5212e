-- The twelve highest packaging ratios, with readable weights.
WITH sections AS (
    SELECT p.rubro, sum(kilo_bruto) AS gross, sum(kilo_neto) AS net
    FROM year_items JOIN products p USING (posicion)
    WHERE kilo_bruto > 0 AND kilo_neto > 0 AND p.rubro IS NOT NULL GROUP BY p.rubro
),
described AS (
    SELECT
        *,
        100 * (gross - net) / gross AS ratio,
        list_transform([gross, net, gross - net], lambda kilos: CASE
            WHEN kilos >= 1000000 THEN round(kilos * 0.000001, 2) || 'M kg'
            WHEN kilos >= 1000 THEN round(kilos * 0.001, 1) || 'K kg'
            ELSE round(kilos, 0) || ' kg'
        END) AS texts
    FROM sections
)
SELECT
    row_number() OVER (ORDER BY (100 * net) / (100 * gross), rubro)::INTEGER AS position, rubro,
    ratio AS ratio_embalaje,
    texts[1] AS gross_text, texts[2] AS net_text, texts[3] AS packaging_text,
    avg(ratio) OVER () AS mean_ratio,
    first_value(rubro) OVER (ORDER BY gross - net DESC, rubro) AS most_packaging
FROM described QUALIFY position <= 12
