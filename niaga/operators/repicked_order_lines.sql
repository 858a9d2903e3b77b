-- Order lines on two or more distinct picklists.
SELECT salesorder_detail_id, COUNT(DISTINCT picklist_id) AS n_picklists,
       list_sort(list_distinct(list(picklist_id))) AS picklist_ids
FROM picklist_detail GROUP BY salesorder_detail_id HAVING COUNT(DISTINCT picklist_id) >= 2
