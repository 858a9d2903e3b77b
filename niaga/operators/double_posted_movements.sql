-- Postings repeating another in every field but the id (NULL equals NULL).
SELECT MIN(item_movement_id) AS keep_id, trx_no, item_id, COUNT(*) - 1 AS copies,
       CAST(amount * (COUNT(*) - 1) AS DECIMAL(38,4)) AS excess_amount
FROM item_movement GROUP BY trx_no, item_id, location_id, qty, amount, invoice_detail_id HAVING COUNT(*) >= 2
