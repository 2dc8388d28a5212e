-- The year's VAT in dollars.
SELECT sum(iva_usd) AS total_iva_usd FROM year_items
