-- uses: throughput_report
SELECT "Region" AS region, SUM("Inward_Qty") AS inward_qty, SUM("Outward_Qty") AS outward_qty
FROM throughput_report GROUP BY "Region"
ORDER BY SUM("Inward_Qty") + SUM("Outward_Qty") DESC NULLS LAST, region ASC NULLS FIRST
