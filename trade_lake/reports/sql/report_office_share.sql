-- The five largest offices and their shares among themselves.
SELECT *, 100 * fob_total / nullif(sum(fob_total) OVER (), 0) AS share_pct
FROM (
    SELECT
        row_number() OVER (ORDER BY sum(fob_dolar) DESC, aduana)::INTEGER AS position,
        aduana AS aduana_nombre,
        sum(fob_dolar) AS fob_total
    FROM year_items WHERE aduana IS NOT NULL GROUP BY aduana QUALIFY position <= 5
)
