-- Per order: cost of goods rounded to cents and gross profit.
WITH cogs AS (SELECT trx_no, -SUM(amount) AS cogs FROM item_movement WHERE invoice_detail_id IS NOT NULL GROUP BY trx_no)
SELECT h.salesorder_id, h.salesorder_no, CAST(ROUND(c.cogs, 2) AS DECIMAL(38,2)) AS cogs,
       CAST(h.sub_total - h.total_disc - COALESCE(h.add_disc, 0) + COALESCE(h.add_fee, 0) - c.cogs AS DECIMAL(38,4)) AS gross_profit
FROM salesorder_header h LEFT JOIN cogs c ON c.trx_no = h.salesorder_no
