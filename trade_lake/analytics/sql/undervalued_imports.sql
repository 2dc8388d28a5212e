-- The import items below a fifth of their code's median price per kilo.
WITH priced AS (
    SELECT
        line_id, posicion, fob_dolar::DECIMAL(20, 2) AS fob, kilo_neto, fob_dolar / kilo_neto AS price,
        count(*) OVER (PARTITION BY posicion) AS peers,
        row_number() OVER (PARTITION BY posicion ORDER BY fob_dolar / kilo_neto) AS place
    FROM imports WHERE posicion IS NOT NULL AND fob_dolar > 0 AND kilo_neto > 0
)
SELECT
    i.line_id, posicion, i.peers, i.price AS usd_per_kg, m.price AS median_usd_per_kg,
    m.price * i.kilo_neto - i.fob AS shortfall_usd
FROM priced i JOIN (SELECT * FROM priced WHERE place = ceil(peers / 2) AND peers >= 10) m USING (posicion)
WHERE 5 * (i.fob * m.kilo_neto) < m.fob * i.kilo_neto
