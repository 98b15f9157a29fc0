-- uses: unique_ledger
SELECT e.posting_date AS "Posting_Date", e.location_code AS "Location_Code", s.location_name AS "Location_Name",
       s.territory_code AS "Region", e.storage_type AS "StorageType", e.customer_no AS "Customer_No",
       e.item_no AS "Item_No", e.entry_type AS "Entry_Type", d.name AS "Customer_name",
       CASE WHEN e.entry_type = 'Purchase' THEN SUM(e.quantity) END AS "Inward_Qty",
       CASE WHEN e.entry_type = 'Sale' THEN SUM(e.quantity) END AS "Outward_Qty",
       CASE WHEN e.entry_type = 'Purchase' THEN SUM(e.quantity_in_pallets) END AS "Inward_Pallet",
       CASE WHEN e.entry_type = 'Sale' THEN SUM(e.quantity_in_pallets) END AS "Outward_Pallet"
FROM unique_ledger e
LEFT JOIN warehouse_sites s ON s.code = e.location_code
LEFT JOIN depositors d ON d.customer_no = e.customer_no
WHERE CAST(e.posting_date AS DATE) BETWEEN DATE '2025-05-26' AND DATE '2026-06-30'
GROUP BY e.posting_date, e.location_code, s.location_name, s.territory_code, e.storage_type, e.customer_no,
         e.item_no, e.entry_type, d.name
