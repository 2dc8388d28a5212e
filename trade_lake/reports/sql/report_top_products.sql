-- The five largest product descriptions.
SELECT
    row_number() OVER (ORDER BY sum(fob_dolar) DESC, p.mercaderia)::INTEGER AS position,
    p.mercaderia,
    if(length(p.mercaderia) > 45, left(p.mercaderia, 45) || '...', p.mercaderia) AS label,
    sum(fob_dolar) AS fob_total
FROM year_items JOIN products p USING (posicion)
WHERE p.mercaderia IS NOT NULL GROUP BY p.mercaderia QUALIFY position <= 5
