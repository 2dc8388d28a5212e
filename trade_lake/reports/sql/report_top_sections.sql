-- The eight largest sections over all dates.
SELECT
    row_number() OVER (ORDER BY sum(fob_dolar) DESC, p.rubro)::INTEGER AS position,
    p.rubro,
    if(length(p.rubro) > 45, left(p.rubro, 45) || '...', p.rubro) AS label,
    sum(fob_dolar) AS fob_total,
    sum(sum(fob_dolar)) OVER () AS grand_total
FROM all_items JOIN products p USING (posicion)
WHERE p.rubro IS NOT NULL GROUP BY p.rubro QUALIFY position <= 8
