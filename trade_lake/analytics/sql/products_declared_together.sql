-- Repeated pairs of codes by a plain self-join, which suits small tables only.
WITH held AS (
    SELECT despacho_cifrado, posicion, count(*) OVER (PARTITION BY posicion) AS holders
    FROM (SELECT DISTINCT despacho_cifrado, posicion FROM lines
        WHERE despacho_cifrado IS NOT NULL AND posicion IS NOT NULL)
)
SELECT
    a.posicion AS posicion_a, b.posicion AS posicion_b, count(*) AS together,
    a.holders AS declarations_a, b.holders AS declarations_b,
    count(*) * (SELECT count(DISTINCT despacho_cifrado) FROM held) / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.despacho_cifrado = b.despacho_cifrado AND a.posicion < b.posicion
GROUP BY 1, 2, 4, 5 HAVING together > 1
