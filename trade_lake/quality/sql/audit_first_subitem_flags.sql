-- The archived items without exactly one flagged row.
SELECT
    despacho_id, item_nro, count(*) AS fact_rows, count(*) FILTER (es_primer_subitem) AS flagged_rows,
    coalesce(sum(fob_usd) FILTER (es_primer_subitem), 0) AS flagged_fob,
    coalesce(max(fob_usd), 0) AS item_fob,
    flagged_fob - item_fob AS fob_error
FROM archive_facts GROUP BY despacho_id, item_nro HAVING flagged_rows <> 1
