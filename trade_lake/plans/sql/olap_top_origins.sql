-- The five largest origins of the item view.
SELECT
    row_number() OVER (ORDER BY sum(fob_dolar) DESC, pais_origen)::INTEGER AS position,
    pais_origen AS origen,
    sum(fob_dolar) AS total
FROM viewed_items GROUP BY pais_origen QUALIFY position <= 5
