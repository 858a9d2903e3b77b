-- Per store: printed address, first logo thumbnail and logo texts.
SELECT store_id,
       COALESCE(address, split_part(CASE WHEN json_valid(setting)
                                         THEN json_extract_string(setting, '$.default_pickup_address.address') END,
                                    ' - ', 2)) AS store_address,
       COALESCE(logo[1].thumbnail, '') AS store_logo,
       left(store_name, 3) AS logo_store,
       CASE WHEN contains(lower(store_name), 'lumo') THEN 'lumo' ELSE 'nara' END AS logo_brand
FROM store
