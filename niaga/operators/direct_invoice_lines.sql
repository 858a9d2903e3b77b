-- Invoice lines that bill no order line.
SELECT d.invoice_detail_id, d.invoice_id, h.invoice_no, h.transaction_date, d.item_id, d.qty_in_base, d.price
FROM invoice_detail d JOIN invoice_header h ON h.invoice_id = d.invoice_id
WHERE d.salesorder_detail_id IS NULL
