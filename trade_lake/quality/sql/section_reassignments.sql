-- The items whose own section differs from their product's.
SELECT
    i.rubro AS declared_rubro, p.rubro AS reported_rubro,
    count(DISTINCT posicion) AS tariff_codes, count(*) AS items, sum(fob_dolar) AS fob_usd
FROM all_items i JOIN products p USING (posicion) WHERE i.rubro IS DISTINCT FROM p.rubro GROUP BY 1, 2
