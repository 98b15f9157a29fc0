-- uses: billing_entries
SELECT item_no AS "ItemNo", customer_no AS "CustomerNo", location_code AS "LocationCode", storage_type AS "StorageType",
       CAST(posting_date AS DATE) AS "TxnDate",
       SUM(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS "InQty",
       SUM(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS "OutQty",
       SUM(quantity) AS "NetQty"
FROM billing_entries
WHERE CAST(posting_date AS DATE) BETWEEN DATE '2025-05-26' AND DATE '2026-06-30'
GROUP BY item_no, customer_no, location_code, storage_type, CAST(posting_date AS DATE)
