-- Average-cost value of each order line.
WITH costs AS (
    SELECT item_id, (SELECT SUM(c) FROM UNNEST(average_costs) AS u(c)) AS cost_sum FROM item
)
SELECT d.salesorder_detail_id, d.item_id, CAST(c.cost_sum * d.qty_in_base AS DECIMAL(38,8)) AS average_cost
FROM salesorder_detail d LEFT JOIN costs c ON c.item_id = d.item_id
