-- Import revenue per tax, in dollars.
WITH taxes AS (
    SELECT tributo, sum(amount / cotizacion) AS monto_usd
    FROM (
        SELECT unnest(['Derecho', 'IVA', 'ISC', 'Renta']) AS tributo, unnest([derecho, iva, isc, renta]) AS amount,
        cotizacion
        FROM imports WHERE cotizacion > 0
    )
    GROUP BY tributo
)
SELECT *, 100 * monto_usd / sum(monto_usd) OVER () AS share_pct, sum(monto_usd) OVER () AS total_usd
FROM taxes WHERE monto_usd > 0
