SELECT location_code, item_no, variant_code, customer_no
FROM sku_settings
WHERE location_code NOT IN (SELECT code FROM report_lists WHERE list_name = 'excluded_locations')
  AND item_no NOT IN (SELECT code FROM report_lists WHERE list_name = 'excluded_items')
