-- uses: throughput_report
SELECT SUM("Inward_Qty") AS total_inward_qty, SUM("Outward_Qty") AS total_outward_qty,
       SUM("Inward_Pallet") AS total_inward_pallet, SUM("Outward_Pallet") AS total_outward_pallet,
       COUNT(DISTINCT "Customer_No") AS active_customers, COUNT(DISTINCT "Location_Code") AS active_locations
FROM throughput_report
