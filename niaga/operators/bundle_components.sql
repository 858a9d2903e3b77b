-- Each bundle's components one level deep, with the component's code, name and variant.
WITH parts AS (
    SELECT i.item_id, u.pos, u.c FROM item i, UNNEST(i.components) WITH ORDINALITY AS u(c, pos)
    WHERE i.is_bundle IS TRUE
)
SELECT p.item_id, CAST(p.pos AS INTEGER) AS position, ci.item_id AS item_id_bundle, ci.item_code AS item_code_bundle,
       ci.item_name AS item_name_bundle,
       CASE WHEN len(ci.variation_values) > 0
            THEN array_to_string(list_transform(ci.variation_values, lambda v: v.value), '-') ELSE ' ' END AS variant_bundle,
       p.c.qty AS qty
FROM parts p JOIN item ci ON ci.item_id = p.c.item_id AND ci.item_code IS NOT NULL
