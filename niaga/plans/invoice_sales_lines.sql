-- Sales lines of direct invoices in the period and warehouses (the report's invoice branch).
SELECT * FROM (
    WITH cs AS (
        SELECT source, channel_status, MIN(status) AS status, MIN(internal_status) AS internal_status
        FROM channel_status GROUP BY source, channel_status
    ), names AS (
        SELECT source, MIN(channel_name) AS channel_name FROM channel_status GROUP BY source
    ), orders AS (
        SELECT h.*, cs.status AS marketplace_status
        FROM salesorder_header h LEFT JOIN cs ON cs.source = h.source AND cs.channel_status = h.channel_status
        WHERE h.transaction_date BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-31 00:00:00+00'
          AND h.location_id IN (1, 2, 3) AND h.is_paid IS TRUE AND h.is_canceled IS NOT TRUE
          AND (cs.internal_status IS NULL OR cs.internal_status <> 'CANCELED')
          AND (h.source IS DISTINCT FROM 64 OR h.transaction_date >= TIMESTAMPTZ '2025-10-02 00:00:00+00')
    ), invoices AS (
        SELECT * FROM invoice_header
        WHERE transaction_date BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-31 00:00:00+00'
          AND location_id IN (1, 2, 3)
    ), ms AS (
        SELECT salesorder_id,
               MAX(CASE WHEN action_id = '900' THEN created_date END) AS rts_at,
               MAX(CASE WHEN action_id = '120' THEN created_date END) AS paid_at,
               MAX(CASE WHEN action_id = '300' THEN created_date END) AS start_pick_at,
               MAX(CASE WHEN action_id = '800' THEN created_date END) AS finish_pack_at
        FROM salesorder_status GROUP BY salesorder_id
    ), items AS (
        SELECT item_id, item_code, item_name, is_bundle,
               CASE WHEN len(variation_values) > 0
                    THEN array_to_string(list_transform(variation_values, lambda v: v.value), '-') ELSE ' ' END AS variant
        FROM item
    ), comps AS (
        SELECT i.item_id, ci.item_code AS item_code_bundle, ci.item_name AS item_name_bundle
        FROM item i, UNNEST(i.components) AS u(c)
        JOIN item ci ON ci.item_id = u.c.item_id AND ci.item_code IS NOT NULL
        WHERE i.is_bundle IS TRUE
    ), cogs AS (
        SELECT trx_no, -SUM(amount) AS cogs FROM item_movement WHERE invoice_detail_id IS NOT NULL GROUP BY trx_no
    ), lines AS (
        SELECT 'order' AS doc_kind, d.salesorder_detail_id AS doc_line_id, o.transaction_date, o.salesorder_no AS doc_no,
               ms.finish_pack_at, ms.paid_at, ms.rts_at, ms.start_pick_at, o.store_id, o.location_id, o.source,
               o.marketplace_status, o.wms_status, o.customer_name, o.contact_id,
               i.item_code, i.item_name, i.is_bundle, c.item_code_bundle, c.item_name_bundle, i.variant,
               d.price, d.qty_in_base, d.disc_amount, d.tax_amount,
               o.sub_total, o.total_disc, o.add_disc, o.add_fee, o.service_fee, o.shipping_cost, o.insurance_cost
        FROM salesorder_detail d JOIN orders o ON o.salesorder_id = d.salesorder_id
        JOIN items i ON i.item_id = d.item_id LEFT JOIN comps c ON c.item_id = d.item_id
        LEFT JOIN ms ON ms.salesorder_id = o.salesorder_id
        UNION ALL
        SELECT 'invoice', d.invoice_detail_id, v.transaction_date, v.invoice_no,
               NULL, NULL, NULL, NULL, v.store_id, v.location_id, v.source,
               NULL, NULL, v.customer_name, v.contact_id,
               i.item_code, i.item_name, i.is_bundle, c.item_code_bundle, c.item_name_bundle, i.variant,
               d.price, d.qty_in_base, d.disc_amount, d.tax_amount,
               v.sub_total, v.total_disc, v.add_disc, v.add_fee, v.service_fee, v.shipping_cost, v.insurance_cost
        FROM invoice_detail d JOIN invoices v ON v.invoice_id = d.invoice_id
        JOIN items i ON i.item_id = d.item_id LEFT JOIN comps c ON c.item_id = d.item_id
        WHERE d.salesorder_detail_id IS NULL
    ), scaled AS (
        SELECT l.*, CAST(price * 10000 AS HUGEINT) * CAST(qty_in_base * 10000 AS HUGEINT) AS g8,
               CAST(COALESCE(add_fee, 0) * 10000 AS HUGEINT) + CAST(COALESCE(shipping_cost, 0) * 10000 AS HUGEINT)
             + CAST(COALESCE(insurance_cost, 0) * 10000 AS HUGEINT) - CAST(COALESCE(add_disc, 0) * 10000 AS HUGEINT)
             - CAST(COALESCE(service_fee, 0) * 10000 AS HUGEINT) AS k4
        FROM lines l
    ), totals AS (
        SELECT doc_kind, doc_no, SUM(g8) AS t8 FROM scaled GROUP BY doc_kind, doc_no
    ), parts AS (
        SELECT s.*, t.t8,
               s.g8 - CAST(s.disc_amount * 10000 AS HUGEINT) * 10000 + CAST(s.tax_amount * 10000 AS HUGEINT) * 10000 AS base8
        FROM scaled s JOIN totals t ON t.doc_kind = s.doc_kind AND t.doc_no = s.doc_no
    ), shares AS (
        SELECT p.*,
            CASE WHEN g8 IS NOT NULL AND t8 <> 0 THEN SIGN(CAST(COALESCE(service_fee, 0) * 10000 AS HUGEINT) * g8) * SIGN(t8)
                * ((2 * ABS(CAST(COALESCE(service_fee, 0) * 10000 AS HUGEINT) * g8) + ABS(t8)) // (2 * ABS(t8))) END AS service4,
            CASE WHEN g8 IS NOT NULL AND t8 <> 0 THEN SIGN(CAST(COALESCE(add_fee, 0) * 10000 AS HUGEINT) * g8) * SIGN(t8)
                * ((2 * ABS(CAST(COALESCE(add_fee, 0) * 10000 AS HUGEINT) * g8) + ABS(t8)) // (2 * ABS(t8))) END AS add_fee4,
            CASE WHEN g8 IS NOT NULL AND t8 <> 0 THEN SIGN(CAST(COALESCE(shipping_cost, 0) * 10000 AS HUGEINT) * g8) * SIGN(t8)
                * ((2 * ABS(CAST(COALESCE(shipping_cost, 0) * 10000 AS HUGEINT) * g8) + ABS(t8)) // (2 * ABS(t8))) END AS shipping4,
            CASE WHEN g8 IS NOT NULL AND t8 <> 0 THEN SIGN(CAST(COALESCE(insurance_cost, 0) * 10000 AS HUGEINT) * g8) * SIGN(t8)
                * ((2 * ABS(CAST(COALESCE(insurance_cost, 0) * 10000 AS HUGEINT) * g8) + ABS(t8)) // (2 * ABS(t8))) END AS insurance4,
            CASE WHEN base8 IS NOT NULL AND t8 <> 0 THEN SIGN(base8 * t8 + k4 * 10000 * g8) * SIGN(t8)
                * ((2 * ABS(base8 * t8 + k4 * 10000 * g8) + ABS(t8 * 1000000)) // (2 * ABS(t8 * 1000000))) END AS net2
        FROM parts p
    )
    SELECT s.doc_kind, s.doc_line_id, s.transaction_date AS order_date, s.doc_no AS order_no,
           s.finish_pack_at, s.paid_at, s.rts_at, s.start_pick_at, st.store_name, s.location_id, n.channel_name,
           s.marketplace_status, s.wms_status, COALESCE(s.customer_name, ct.contact_name) AS customer_name,
           ct.email AS customer_email, s.item_code, s.item_name,
           CASE WHEN s.is_bundle THEN 'Ya' ELSE 'Tidak' END AS is_bundle, s.item_code_bundle, s.item_name_bundle, s.variant,
           CAST(ROUND(COALESCE(s.price, 0)) AS DECIMAL(38,0)) AS unit_price,
           CAST(ROUND(COALESCE(s.qty_in_base, 0)) AS DECIMAL(38,0)) AS qty,
           CAST(ROUND(COALESCE(s.disc_amount, 0)) AS DECIMAL(38,0)) AS discount,
           CAST(ROUND(COALESCE(s.tax_amount, 0)) AS DECIMAL(38,0)) AS tax,
           s.sub_total,
           CAST(CAST(s.service4 AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS service_fee,
           CAST(CAST(s.add_fee4 AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS add_fee,
           CAST(CAST(s.shipping4 AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS shipping_cost,
           CAST(CAST(s.insurance4 AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS insurance_cost,
           CAST(ROUND(s.price * s.qty_in_base - COALESCE(s.disc_amount, 0)) AS DECIMAL(38,0)) AS line_total,
           CAST(ROUND(cg.cogs, 2) AS DECIMAL(38,2)) AS cogs,
           CAST(CAST(s.net2 AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS net_sales,
           CAST(s.sub_total - s.total_disc - COALESCE(s.add_disc, 0) + COALESCE(s.add_fee, 0) - cg.cogs AS DECIMAL(38,4)) AS gross_profit,
           ct.s_address AS address, ct.s_city AS city
    FROM shares s
    LEFT JOIN store st ON st.store_id = s.store_id
    LEFT JOIN names n ON n.source = s.source
    LEFT JOIN contact ct ON ct.contact_id = s.contact_id
    LEFT JOIN cogs cg ON cg.trx_no = s.doc_no
) AS report WHERE doc_kind = 'invoice'
