-- Orders whose marketplace amount differs from the grand total.
SELECT salesorder_id, source, grand_total, total_amount_mp, total_amount_mp - grand_total AS diff,
       CASE WHEN grand_total <> 0 THEN CAST(total_amount_mp - grand_total AS DOUBLE) / CAST(grand_total AS DOUBLE) END AS rel_diff
FROM salesorder_header
WHERE total_amount_mp IS NOT NULL AND total_amount_mp <> 0 AND grand_total IS NOT NULL AND total_amount_mp <> grand_total
