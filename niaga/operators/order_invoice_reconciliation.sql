-- Each invoiced order line against the invoice lines that bill it.
WITH b AS (
    SELECT salesorder_detail_id, COUNT(*) AS invoice_lines, CAST(SUM(qty_in_base) AS DECIMAL(38,4)) AS invoiced_qty
    FROM invoice_detail WHERE salesorder_detail_id IS NOT NULL GROUP BY ALL
)
SELECT b.salesorder_detail_id, b.invoice_lines, b.invoiced_qty,
       CAST(b.invoiced_qty - d.qty_in_base AS DECIMAL(38,4)) AS qty_gap,
       CASE WHEN b.invoice_lines > 1 THEN 'double'
            WHEN b.invoiced_qty - d.qty_in_base IS NULL OR b.invoiced_qty - d.qty_in_base <> 0 THEN 'qty_mismatch'
            ELSE 'ok' END AS status
FROM b JOIN salesorder_detail d ON d.salesorder_detail_id = b.salesorder_detail_id
