-- uses: unique_ledger
SELECT CAST(e.posting_date AS DATE) AS "Posting_Date", e.location_code AS "Location_Code", s.location_name AS "Location_Name",
       s.territory_code AS "Region", e.storage_type AS "StorageType", e.customer_no AS "Customer_No", d.name AS "Customer_name",
       CAST(COALESCE(SUM(CASE WHEN e.entry_type = 'Purchase' THEN e.quantity END), 0) AS DECIMAL(36,2)) AS "Inward_Qty",
       CAST(COALESCE(SUM(CASE WHEN e.entry_type = 'Sale' THEN e.quantity END), 0) AS DECIMAL(36,2)) AS "Outward_Qty",
       CAST(COALESCE(SUM(CASE WHEN e.entry_type = 'Purchase' THEN e.quantity_in_pallets END), 0) AS DECIMAL(36,2)) AS "Inward_Pallet",
       CAST(COALESCE(SUM(CASE WHEN e.entry_type = 'Sale' THEN e.quantity_in_pallets END), 0) AS DECIMAL(36,2)) AS "Outward_Pallet"
FROM unique_ledger e
LEFT JOIN warehouse_sites s ON s.code = e.location_code
LEFT JOIN depositors d ON d.customer_no = e.customer_no
WHERE CAST(e.posting_date AS DATE) BETWEEN DATE '2025-05-26' AND DATE '2026-06-30'
  AND e.customer_no <> ''
GROUP BY CAST(e.posting_date AS DATE), e.location_code, s.location_name, s.territory_code, e.storage_type, e.customer_no, d.name
