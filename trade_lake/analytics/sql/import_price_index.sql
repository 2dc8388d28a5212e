-- Price indices over the codes that a month shares with January.
WITH prices AS (
    SELECT posicion, month(oficializacion)::INTEGER AS mes_numero, sum(kilo_neto) AS kilos,
    sum(fob_dolar) / kilos AS price
    FROM imports WHERE fob_dolar > 0 AND kilo_neto > 0 GROUP BY 1, 2
)
SELECT
    m.mes_numero, count(*) AS matched_codes,
    100 * sum(m.price * j.kilos) / sum(j.price * j.kilos) AS laspeyres,
    100 * sum(m.price * m.kilos) / sum(j.price * m.kilos) AS paasche,
    sqrt(laspeyres * paasche) AS fisher
FROM prices m JOIN prices j ON j.posicion = m.posicion AND j.mes_numero = 1 GROUP BY 1
