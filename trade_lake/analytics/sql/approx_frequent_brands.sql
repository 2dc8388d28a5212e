-- The brands on at least one line in 200, from a count of every spelling.
SELECT sub_item_marca AS marca, count(*) AS estimated_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM customs_lines WHERE sub_item_marca IS NOT NULL GROUP BY 1 QUALIFY 200 * estimated_lines >= total_lines
