-- Per reference: rows naming no row of the referenced table, and NULL values.
SELECT 'header.store_id' AS reference,
       COUNT(*) FILTER (WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store WHERE store_id IS NOT NULL)) AS orphans,
       COUNT(*) FILTER (WHERE store_id IS NULL) AS nulls FROM salesorder_header
UNION ALL
SELECT 'header.contact_id',
       COUNT(*) FILTER (WHERE contact_id IS NOT NULL AND contact_id NOT IN (SELECT contact_id FROM contact WHERE contact_id IS NOT NULL)),
       COUNT(*) FILTER (WHERE contact_id IS NULL) FROM salesorder_header
UNION ALL
SELECT 'detail.salesorder_id',
       COUNT(*) FILTER (WHERE salesorder_id IS NOT NULL AND salesorder_id NOT IN (SELECT salesorder_id FROM salesorder_header WHERE salesorder_id IS NOT NULL)),
       COUNT(*) FILTER (WHERE salesorder_id IS NULL) FROM salesorder_detail
UNION ALL
SELECT 'detail.item_id',
       COUNT(*) FILTER (WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM item WHERE item_id IS NOT NULL)),
       COUNT(*) FILTER (WHERE item_id IS NULL) FROM salesorder_detail
UNION ALL
SELECT 'status.salesorder_id',
       COUNT(*) FILTER (WHERE salesorder_id IS NOT NULL AND salesorder_id NOT IN (SELECT salesorder_id FROM salesorder_header WHERE salesorder_id IS NOT NULL)),
       COUNT(*) FILTER (WHERE salesorder_id IS NULL) FROM salesorder_status
UNION ALL
SELECT 'invoice_detail.item_id',
       COUNT(*) FILTER (WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM item WHERE item_id IS NOT NULL)),
       COUNT(*) FILTER (WHERE item_id IS NULL) FROM invoice_detail
UNION ALL
SELECT 'picklist.salesorder_detail_id',
       COUNT(*) FILTER (WHERE salesorder_detail_id IS NOT NULL AND salesorder_detail_id NOT IN (SELECT salesorder_detail_id FROM salesorder_detail WHERE salesorder_detail_id IS NOT NULL)),
       COUNT(*) FILTER (WHERE salesorder_detail_id IS NULL) FROM picklist_detail
