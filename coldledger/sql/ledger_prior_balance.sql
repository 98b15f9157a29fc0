-- uses: billing_entries
SELECT item_no AS "ItemNo", customer_no AS "CustomerNo", location_code AS "LocationCode", storage_type AS "StorageType",
       SUM(quantity) AS "PriorBalance"
FROM billing_entries
WHERE posting_date < TIMESTAMP '2025-05-26 00:00:00'
GROUP BY item_no, customer_no, location_code, storage_type
