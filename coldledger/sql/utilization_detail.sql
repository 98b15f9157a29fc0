-- uses: utilization_report
SELECT CAST(ROW_NUMBER() OVER (ORDER BY "OnDate" DESC, "Code" ASC NULLS FIRST, "Primary_Customer_No" ASC NULLS FIRST,
       "Region" ASC NULLS FIRST, "Frozen" ASC NULLS FIRST, "Chilled" ASC NULLS FIRST, "DRY" ASC NULLS FIRST) AS INTEGER) AS row_no, *
FROM utilization_report
ORDER BY row_no LIMIT 2000
