-- uses: throughput_report
SELECT "Posting_Date" AS posting_date, SUM("Inward_Qty") AS inward_qty, SUM("Outward_Qty") AS outward_qty,
       SUM("Inward_Pallet") AS inward_pallet, SUM("Outward_Pallet") AS outward_pallet
FROM throughput_report GROUP BY "Posting_Date" ORDER BY posting_date
