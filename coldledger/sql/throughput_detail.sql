-- uses: throughput_report
SELECT CAST(ROW_NUMBER() OVER (ORDER BY "Posting_Date" DESC, "Location_Code" ASC NULLS FIRST, "StorageType" ASC NULLS FIRST,
       "Customer_No" ASC NULLS FIRST) AS INTEGER) AS row_no, *
FROM throughput_report
ORDER BY row_no LIMIT 500
