-- January's rankings from the raw lines, per scope.
WITH entries AS (
    SELECT *, unnest(['country', 'product', 'office']) AS panel, unnest([pais_origen, posicion, aduana]) AS name
    FROM january_lines WHERE is_kept
),
best AS (
    SELECT
        scope, panel,
        row_number() OVER (
            PARTITION BY scope, panel ORDER BY sum(coalesce(raw_fob, 0)) DESC, name
        )::INTEGER AS position,
        name,
        first(mercaderia ORDER BY archivo, line_id)
            FILTER (panel = 'product' AND mercaderia IS NOT NULL) AS description,
        sum(coalesce(raw_fob, 0)) AS fob
    FROM entries WHERE name IS NOT NULL GROUP BY scope, panel, name QUALIFY position <= if(panel = 'country', 10, 5)
)
SELECT
    * EXCLUDE (fob), fob::DOUBLE AS fob_total,
    if(panel = 'office', 100 * (fob / nullif(sum(fob) OVER (PARTITION BY scope, panel), 0)), NULL) AS share_pct
FROM best
