-- Each order with the invoices whose reference number is its order number.
WITH counts AS (SELECT ref_no, COUNT(*) AS n FROM invoice_header WHERE ref_no IS NOT NULL GROUP BY ref_no)
SELECT h.salesorder_id, h.salesorder_no, i.invoice_id, i.invoice_no, COALESCE(c.n, 0) AS n_invoices
FROM salesorder_header h
LEFT JOIN invoice_header i ON i.ref_no = h.salesorder_no
LEFT JOIN counts c ON c.ref_no = h.salesorder_no
