WITH dup AS (
  SELECT 'stock_items' AS table_name, 'duplicate_key' AS "check",
         (SELECT COUNT(*) FROM (SELECT item_no FROM stock_items WHERE item_no IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS violations,
         (SELECT COUNT(*) FROM stock_items) AS rows
  UNION ALL SELECT 'stock_items', 'null_key', (SELECT COUNT(*) FROM stock_items WHERE item_no IS NULL OR item_no = ''), (SELECT COUNT(*) FROM stock_items)
  UNION ALL SELECT 'depositors', 'duplicate_key',
         (SELECT COUNT(*) FROM (SELECT customer_no FROM depositors WHERE customer_no IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)),
         (SELECT COUNT(*) FROM depositors)
  UNION ALL SELECT 'depositors', 'null_key', (SELECT COUNT(*) FROM depositors WHERE customer_no IS NULL OR customer_no = ''), (SELECT COUNT(*) FROM depositors)
  UNION ALL SELECT 'warehouse_sites', 'duplicate_key',
         (SELECT COUNT(*) FROM (SELECT code FROM warehouse_sites WHERE code IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)),
         (SELECT COUNT(*) FROM warehouse_sites)
  UNION ALL SELECT 'warehouse_sites', 'null_key', (SELECT COUNT(*) FROM warehouse_sites WHERE code IS NULL OR code = ''), (SELECT COUNT(*) FROM warehouse_sites)
  UNION ALL SELECT 'unit_conversions', 'duplicate_key',
         (SELECT COUNT(*) FROM (SELECT item_no, code FROM unit_conversions GROUP BY 1, 2 HAVING COUNT(*) > 1)),
         (SELECT COUNT(*) FROM unit_conversions)
  UNION ALL SELECT 'sku_settings', 'duplicate_key',
         (SELECT COUNT(*) FROM (SELECT location_code, item_no, variant_code FROM sku_settings GROUP BY 1, 2, 3 HAVING COUNT(*) > 1)),
         (SELECT COUNT(*) FROM sku_settings)
  UNION ALL SELECT 'report_lists', 'duplicate_key',
         (SELECT COUNT(*) FROM (SELECT list_name, code FROM report_lists GROUP BY 1, 2 HAVING COUNT(*) > 1)),
         (SELECT COUNT(*) FROM report_lists)
  UNION ALL SELECT 'calendar_days', 'duplicate_key',
         (SELECT COUNT(*) FROM (SELECT cal_date FROM calendar_days GROUP BY 1 HAVING COUNT(*) > 1)),
         (SELECT COUNT(*) FROM calendar_days)
  UNION ALL SELECT 'calendar_days', 'missing_date',
         (SELECT COUNT(*) FROM generate_series((SELECT CAST(MIN(cal_date) AS TIMESTAMP) FROM calendar_days),
                                               (SELECT CAST(MAX(cal_date) AS TIMESTAMP) FROM calendar_days), INTERVAL 1 DAY) t(d)
          WHERE CAST(d AS DATE) NOT IN (SELECT cal_date FROM calendar_days)),
         (SELECT COUNT(*) FROM calendar_days)
)
SELECT * FROM dup
