-- Per buying contact: orders, first and last order time, distinct stores and net sales.
WITH line_net AS (
    WITH lines AS (
        SELECT d.salesorder_detail_id, h.salesorder_no, d.price, d.qty_in_base, d.disc_amount, d.tax_amount,
               h.sub_total, h.total_disc, h.add_disc, h.add_fee, h.service_fee, h.shipping_cost, h.insurance_cost,
               CAST(d.price * 10000 AS HUGEINT) * CAST(d.qty_in_base * 10000 AS HUGEINT) AS g8
        FROM salesorder_detail d JOIN salesorder_header h ON h.salesorder_id = d.salesorder_id
    ), totals AS (
        SELECT salesorder_no, SUM(g8) AS t8 FROM lines GROUP BY salesorder_no
    ), cogs AS (
        SELECT trx_no, -SUM(amount) AS cogs FROM item_movement WHERE invoice_detail_id IS NOT NULL GROUP BY trx_no
    ), parts AS (
        SELECT l.*, t.t8,
               CAST(COALESCE(l.add_fee, 0) * 10000 AS HUGEINT) + CAST(COALESCE(l.shipping_cost, 0) * 10000 AS HUGEINT)
             + CAST(COALESCE(l.insurance_cost, 0) * 10000 AS HUGEINT) - CAST(COALESCE(l.add_disc, 0) * 10000 AS HUGEINT)
             - CAST(COALESCE(l.service_fee, 0) * 10000 AS HUGEINT) AS k4,
               l.g8 - CAST(l.disc_amount * 10000 AS HUGEINT) * 10000 + CAST(l.tax_amount * 10000 AS HUGEINT) * 10000 AS base8,
               c.cogs
        FROM lines l LEFT JOIN totals t USING (salesorder_no) LEFT JOIN cogs c ON c.trx_no = l.salesorder_no
    ), shares AS (
        SELECT p.*,
            CASE WHEN g8 IS NOT NULL AND t8 <> 0 THEN
                SIGN(CAST(COALESCE(service_fee, 0) * 10000 AS HUGEINT) * g8) * SIGN(t8)
                * ((2 * ABS(CAST(COALESCE(service_fee, 0) * 10000 AS HUGEINT) * g8) + ABS(t8)) // (2 * ABS(t8))) END AS service4,
            CASE WHEN g8 IS NOT NULL AND t8 <> 0 THEN
                SIGN(CAST(COALESCE(add_fee, 0) * 10000 AS HUGEINT) * g8) * SIGN(t8)
                * ((2 * ABS(CAST(COALESCE(add_fee, 0) * 10000 AS HUGEINT) * g8) + ABS(t8)) // (2 * ABS(t8))) END AS add_fee4,
            CASE WHEN g8 IS NOT NULL AND t8 <> 0 THEN
                SIGN(CAST(COALESCE(shipping_cost, 0) * 10000 AS HUGEINT) * g8) * SIGN(t8)
                * ((2 * ABS(CAST(COALESCE(shipping_cost, 0) * 10000 AS HUGEINT) * g8) + ABS(t8)) // (2 * ABS(t8))) END AS shipping4,
            CASE WHEN g8 IS NOT NULL AND t8 <> 0 THEN
                SIGN(CAST(COALESCE(insurance_cost, 0) * 10000 AS HUGEINT) * g8) * SIGN(t8)
                * ((2 * ABS(CAST(COALESCE(insurance_cost, 0) * 10000 AS HUGEINT) * g8) + ABS(t8)) // (2 * ABS(t8))) END AS insurance4,
            CASE WHEN base8 IS NOT NULL AND t8 <> 0 THEN
                SIGN(base8 * t8 + k4 * 10000 * g8) * SIGN(t8)
                * ((2 * ABS(base8 * t8 + k4 * 10000 * g8) + ABS(t8 * 1000000)) // (2 * ABS(t8 * 1000000))) END AS net2
        FROM parts p
    )
    SELECT salesorder_detail_id, salesorder_no,
           CAST(ROUND(COALESCE(price, 0)) AS DECIMAL(38,0)) AS unit_price,
           CAST(ROUND(COALESCE(qty_in_base, 0)) AS DECIMAL(38,0)) AS qty,
           CAST(ROUND(COALESCE(disc_amount, 0)) AS DECIMAL(38,0)) AS discount,
           CAST(ROUND(COALESCE(tax_amount, 0)) AS DECIMAL(38,0)) AS tax,
           CAST(ROUND(price * qty_in_base - COALESCE(disc_amount, 0)) AS DECIMAL(38,0)) AS line_total,
           CAST(CAST(service4 AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS service_fee,
           CAST(CAST(add_fee4 AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS add_fee,
           CAST(CAST(shipping4 AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS shipping_cost,
           CAST(CAST(insurance4 AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS insurance_cost,
           CAST(CAST(net2 AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS net_sales,
           CAST(sub_total - total_disc - COALESCE(add_disc, 0) + COALESCE(add_fee, 0) - cogs AS DECIMAL(38,4)) AS gross_profit
    FROM shares
), lines AS (
    SELECT d.salesorder_detail_id, d.salesorder_id, d.item_id, d.qty_in_base, n.net_sales,
           h.transaction_date, h.store_id, h.source, h.contact_id
    FROM salesorder_detail d JOIN salesorder_header h ON h.salesorder_id = d.salesorder_id
    JOIN line_net n ON n.salesorder_detail_id = d.salesorder_detail_id
    WHERE h.is_paid IS TRUE AND h.is_canceled IS NOT TRUE
), orders AS (
    SELECT salesorder_id, transaction_date, store_id, source, contact_id FROM salesorder_header
    WHERE is_paid IS TRUE AND is_canceled IS NOT TRUE
), per_order AS (
    SELECT o.salesorder_id, o.contact_id, o.transaction_date, o.store_id, SUM(l.net_sales) AS net_sales
    FROM orders o LEFT JOIN lines l ON l.salesorder_id = o.salesorder_id
    WHERE o.contact_id IS NOT NULL GROUP BY ALL
)
SELECT contact_id, COUNT(*) AS orders, MIN(transaction_date) AS first_order_at, MAX(transaction_date) AS last_order_at,
       COUNT(DISTINCT store_id) AS stores, CAST(SUM(net_sales) AS DECIMAL(38,2)) AS net_sales
FROM per_order GROUP BY contact_id
