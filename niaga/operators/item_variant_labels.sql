-- Each item's variation values joined with '-', NULLs skipped; ' ' for NULL or empty.
SELECT item_id,
       CASE WHEN len(variation_values) > 0
            THEN array_to_string(list_transform(variation_values, lambda v: v.value), '-')
            ELSE ' ' END AS variant
FROM item
