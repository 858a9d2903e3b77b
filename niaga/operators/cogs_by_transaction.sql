-- Cost of goods per document number from postings of invoice lines.
SELECT trx_no, CAST(-SUM(amount) AS DECIMAL(38,4)) AS cogs
FROM item_movement WHERE invoice_detail_id IS NOT NULL GROUP BY trx_no
