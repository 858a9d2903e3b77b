-- Order numbers carried by two or more headers.
SELECT salesorder_no, COUNT(*) AS n_orders, MIN(salesorder_id) AS first_id, MAX(salesorder_id) AS last_id,
       list_sort(list_distinct(list(source))) AS sources
FROM salesorder_header GROUP BY salesorder_no HAVING COUNT(*) >= 2
