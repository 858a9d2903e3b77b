-- Invoice lines with no stock posting, and postings naming unknown invoice lines.
SELECT 'unposted' AS kind, d.invoice_detail_id AS id, d.invoice_detail_id AS ref
FROM invoice_detail d
WHERE NOT EXISTS (SELECT 1 FROM item_movement m WHERE m.invoice_detail_id = d.invoice_detail_id)
UNION ALL
SELECT 'unknown_line', m.item_movement_id, m.invoice_detail_id
FROM item_movement m
WHERE m.invoice_detail_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM invoice_detail d WHERE d.invoice_detail_id = m.invoice_detail_id)
