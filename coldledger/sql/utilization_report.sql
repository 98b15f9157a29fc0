SELECT u.region AS "Region", u.primary_customer_no AS "Primary_Customer_No", d.name AS "Customer_Name", u.code AS "Code",
       s.location_name AS "Location_Name", u.frozen AS "Frozen", u.frozen_capacity AS "Frozen_Capacity",
       u.chilled AS "Chilled", u.chilled_capacity AS "Chilled_Capacity", u.dry AS "DRY", u.dry_capacity AS "Dry_Capacity",
       u.on_date AS "OnDate"
FROM daily_utilization u
LEFT JOIN depositors d ON d.customer_no = u.primary_customer_no
LEFT JOIN warehouse_sites s ON s.code = u.code
WHERE u.on_date BETWEEN DATE '2025-05-26' AND DATE '2026-06-30'
