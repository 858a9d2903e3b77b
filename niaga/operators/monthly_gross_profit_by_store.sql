-- Monthly gross profit per store, each paid, active order once.
WITH cogs AS (SELECT trx_no, -SUM(amount) AS cogs FROM item_movement WHERE invoice_detail_id IS NOT NULL GROUP BY trx_no),
o AS (
    SELECT CAST(date_trunc('month', h.transaction_date) AS DATE) AS month, h.store_id,
           h.sub_total - h.total_disc - COALESCE(h.add_disc, 0) + COALESCE(h.add_fee, 0) - c.cogs AS gp
    FROM salesorder_header h LEFT JOIN cogs c ON c.trx_no = h.salesorder_no
    WHERE h.is_paid IS TRUE AND h.is_canceled IS NOT TRUE
)
SELECT month, store_id, COUNT(*) AS orders, COUNT(gp) AS orders_with_profit, CAST(SUM(gp) AS DECIMAL(38,4)) AS gross_profit
FROM o GROUP BY ALL
