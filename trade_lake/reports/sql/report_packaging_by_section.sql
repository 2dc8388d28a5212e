-- Weights, packaging and freight per section.
WITH sections AS (
    SELECT p.rubro, count(*) AS items, sum(kilo_bruto) AS gross, sum(kilo_neto) AS net, sum(flete_dolar) AS freight
    FROM year_items JOIN products p USING (posicion)
    WHERE kilo_bruto > 0 AND kilo_neto > 0 AND p.rubro IS NOT NULL GROUP BY p.rubro
)
SELECT
    rubro, if(length(rubro) > 38, left(rubro, 38) || '…', rubro) AS label, items,
    gross AS total_kilo_bruto, net AS total_kilo_neto, freight AS total_flete_usd, gross - net AS peso_embalaje_kg,
    100 * (gross - net) / gross AS ratio_embalaje, freight / gross AS flete_por_kg_bruto,
    CASE WHEN 5 * (gross - net) > gross THEN 'intensivo' WHEN 10 * (gross - net) > gross THEN 'moderado'
        ELSE 'ligero' END AS banda,
    row_number() OVER (ORDER BY gross DESC, rubro)::INTEGER AS rank_gross,
    row_number() OVER (ORDER BY (100 * net) / (100 * gross), rubro)::INTEGER AS rank_ratio,
    row_number() OVER (ORDER BY gross - net DESC, rubro)::INTEGER AS rank_packaging
FROM sections
