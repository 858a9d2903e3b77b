-- Per table: rows, NULL first-column keys, rows with a repeated key, rows repeating an earlier row.
SELECT 'salesorder_header' AS table_name, 'rows' AS "check", COUNT(*) AS violations FROM salesorder_header
UNION ALL SELECT 'salesorder_header', 'null_key', COUNT(*) FILTER (WHERE salesorder_id IS NULL) FROM salesorder_header
UNION ALL SELECT 'salesorder_header', 'repeated_key', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT COUNT(*) AS n FROM salesorder_header WHERE salesorder_id IS NOT NULL GROUP BY salesorder_id)
UNION ALL SELECT 'salesorder_header', 'repeated_row', COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM salesorder_header GROUP BY salesorder_id, salesorder_no, source, store_id, location_id, contact_id, transaction_date, created_date, due_date, is_paid, is_canceled, is_cod, sub_total, total_disc, add_disc, add_fee, service_fee, shipping_cost, insurance_cost, buyer_shipping_cost, grand_total, total_amount_mp, customer_name, channel_status, wms_status, payment_method, note, username, booking_no, tracking_number, dropshipper, district_cd, sort_code, destination_code, zone_name, zone_id, return_zone_id, shipping_address, shipping_area, shipping_city, shipping_province, shipping_post_code, shipping_country, shipping_subdistrict, extra_info, picked_in)
UNION ALL
SELECT 'salesorder_detail' AS table_name, 'rows' AS "check", COUNT(*) AS violations FROM salesorder_detail
UNION ALL SELECT 'salesorder_detail', 'null_key', COUNT(*) FILTER (WHERE salesorder_detail_id IS NULL) FROM salesorder_detail
UNION ALL SELECT 'salesorder_detail', 'repeated_key', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT COUNT(*) AS n FROM salesorder_detail WHERE salesorder_detail_id IS NOT NULL GROUP BY salesorder_detail_id)
UNION ALL SELECT 'salesorder_detail', 'repeated_row', COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM salesorder_detail GROUP BY salesorder_detail_id, salesorder_id, item_id, qty_in_base, price, disc_amount, tax_amount, shipper, tracking_no, ticket_no)
UNION ALL
SELECT 'salesorder_status' AS table_name, 'rows' AS "check", COUNT(*) AS violations FROM salesorder_status
UNION ALL SELECT 'salesorder_status', 'null_key', COUNT(*) FILTER (WHERE salesorder_id IS NULL) FROM salesorder_status
UNION ALL SELECT 'salesorder_status', 'repeated_key', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT COUNT(*) AS n FROM salesorder_status WHERE salesorder_id IS NOT NULL GROUP BY salesorder_id)
UNION ALL SELECT 'salesorder_status', 'repeated_row', COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM salesorder_status GROUP BY salesorder_id, action_id, created_date, received_at)
UNION ALL
SELECT 'invoice_header' AS table_name, 'rows' AS "check", COUNT(*) AS violations FROM invoice_header
UNION ALL SELECT 'invoice_header', 'null_key', COUNT(*) FILTER (WHERE invoice_id IS NULL) FROM invoice_header
UNION ALL SELECT 'invoice_header', 'repeated_key', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT COUNT(*) AS n FROM invoice_header WHERE invoice_id IS NOT NULL GROUP BY invoice_id)
UNION ALL SELECT 'invoice_header', 'repeated_row', COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM invoice_header GROUP BY invoice_id, invoice_no, ref_no, contact_id, store_id, location_id, source, transaction_date, customer_name, sub_total, total_disc, add_disc, add_fee, service_fee, shipping_cost, insurance_cost)
UNION ALL
SELECT 'invoice_detail' AS table_name, 'rows' AS "check", COUNT(*) AS violations FROM invoice_detail
UNION ALL SELECT 'invoice_detail', 'null_key', COUNT(*) FILTER (WHERE invoice_detail_id IS NULL) FROM invoice_detail
UNION ALL SELECT 'invoice_detail', 'repeated_key', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT COUNT(*) AS n FROM invoice_detail WHERE invoice_detail_id IS NOT NULL GROUP BY invoice_detail_id)
UNION ALL SELECT 'invoice_detail', 'repeated_row', COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM invoice_detail GROUP BY invoice_detail_id, invoice_id, item_id, salesorder_detail_id, qty_in_base, price, disc_amount, tax_amount)
UNION ALL
SELECT 'item_movement' AS table_name, 'rows' AS "check", COUNT(*) AS violations FROM item_movement
UNION ALL SELECT 'item_movement', 'null_key', COUNT(*) FILTER (WHERE item_movement_id IS NULL) FROM item_movement
UNION ALL SELECT 'item_movement', 'repeated_key', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT COUNT(*) AS n FROM item_movement WHERE item_movement_id IS NOT NULL GROUP BY item_movement_id)
UNION ALL SELECT 'item_movement', 'repeated_row', COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM item_movement GROUP BY item_movement_id, trx_no, item_id, location_id, qty, amount, invoice_detail_id, created_date)
UNION ALL
SELECT 'contact' AS table_name, 'rows' AS "check", COUNT(*) AS violations FROM contact
UNION ALL SELECT 'contact', 'null_key', COUNT(*) FILTER (WHERE contact_id IS NULL) FROM contact
UNION ALL SELECT 'contact', 'repeated_key', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT COUNT(*) AS n FROM contact WHERE contact_id IS NOT NULL GROUP BY contact_id)
UNION ALL SELECT 'contact', 'repeated_row', COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM contact GROUP BY contact_id, contact_name, email, phone, s_address, s_area, s_city, s_province, s_post_code, is_dropshipper)
UNION ALL
SELECT 'picklist_detail' AS table_name, 'rows' AS "check", COUNT(*) AS violations FROM picklist_detail
UNION ALL SELECT 'picklist_detail', 'null_key', COUNT(*) FILTER (WHERE picklist_id IS NULL) FROM picklist_detail
UNION ALL SELECT 'picklist_detail', 'repeated_key', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT COUNT(*) AS n FROM picklist_detail WHERE picklist_id IS NOT NULL GROUP BY picklist_id)
UNION ALL SELECT 'picklist_detail', 'repeated_row', COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM picklist_detail GROUP BY picklist_id, picklist_no, picklist_created_date, salesorder_id, salesorder_detail_id, bin_id, bin_final_code)
UNION ALL
SELECT 'label_request' AS table_name, 'rows' AS "check", COUNT(*) AS violations FROM label_request
UNION ALL SELECT 'label_request', 'null_key', COUNT(*) FILTER (WHERE request_id IS NULL) FROM label_request
UNION ALL SELECT 'label_request', 'repeated_key', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT COUNT(*) AS n FROM label_request WHERE request_id IS NOT NULL GROUP BY request_id)
UNION ALL SELECT 'label_request', 'repeated_row', COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM label_request GROUP BY request_id, requested_at, requested_by, payload)
UNION ALL
SELECT 'item' AS table_name, 'rows' AS "check", COUNT(*) AS violations FROM item
UNION ALL SELECT 'item', 'null_key', COUNT(*) FILTER (WHERE item_id IS NULL) FROM item
UNION ALL SELECT 'item', 'repeated_key', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT COUNT(*) AS n FROM item WHERE item_id IS NOT NULL GROUP BY item_id)
UNION ALL SELECT 'item', 'repeated_row', COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM item GROUP BY item_id, item_group_id, item_code, item_name, rack_no, is_bundle, package_weight, group_package_weight, variation_values, components, average_costs)
UNION ALL
SELECT 'store' AS table_name, 'rows' AS "check", COUNT(*) AS violations FROM store
UNION ALL SELECT 'store', 'null_key', COUNT(*) FILTER (WHERE store_id IS NULL) FROM store
UNION ALL SELECT 'store', 'repeated_key', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT COUNT(*) AS n FROM store WHERE store_id IS NOT NULL GROUP BY store_id)
UNION ALL SELECT 'store', 'repeated_row', COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM store GROUP BY store_id, store_name, store_phone, address, setting, logo)
UNION ALL
SELECT 'channel_status' AS table_name, 'rows' AS "check", COUNT(*) AS violations FROM channel_status
UNION ALL SELECT 'channel_status', 'null_key', COUNT(*) FILTER (WHERE source IS NULL) FROM channel_status
UNION ALL SELECT 'channel_status', 'repeated_key', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT COUNT(*) AS n FROM channel_status WHERE source IS NOT NULL GROUP BY source)
UNION ALL SELECT 'channel_status', 'repeated_row', COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM channel_status GROUP BY source, channel_name, channel_status, status, internal_status)
