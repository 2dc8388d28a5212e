-- The year's FOB.
SELECT sum(fob_dolar) AS total_fob FROM year_items
