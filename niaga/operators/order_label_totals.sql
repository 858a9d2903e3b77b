-- Per order: label total, marketplace amount and buyer shipping under both layouts.
SELECT salesorder_id,
       CASE WHEN source = 64 THEN total_amount_mp ELSE grand_total END AS std_total,
       COALESCE(total_amount_mp, grand_total + buyer_shipping_cost) AS std_total_amount_mp,
       buyer_shipping_cost AS std_buyer_shipping_cost,
       CASE WHEN source IN (64, 128, 131076) THEN total_amount_mp ELSE grand_total END AS bundle_total,
       CASE WHEN source = 1 THEN grand_total
            WHEN total_amount_mp IS NULL OR total_amount_mp = 0 THEN 0 ELSE total_amount_mp END AS bundle_total_amount_mp,
       CASE WHEN source = 1 THEN shipping_cost ELSE buyer_shipping_cost END AS bundle_buyer_shipping_cost
FROM salesorder_header
