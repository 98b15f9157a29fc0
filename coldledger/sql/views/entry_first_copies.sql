-- One row per entry: first copy's values, extraction times, number of copies, rejection reason.
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY entry_no ORDER BY extracted_at) AS rn,
         MIN(extracted_at) OVER (PARTITION BY entry_no) AS first_extracted_at,
         MAX(extracted_at) OVER (PARTITION BY entry_no) AS last_extracted_at,
         COUNT(*) OVER (PARTITION BY entry_no) AS copies
  FROM ledger_entries
)
SELECT entry_no, item_no, customer_no, location_code, storage_type, posting_date, entry_type, quantity,
       quantity_in_pallets, document_no, first_extracted_at, last_extracted_at, CAST(copies AS INTEGER) AS copies,
       CASE WHEN posting_date IS NULL THEN 'null_posting_date'
            WHEN quantity IS NULL THEN 'null_quantity'
            WHEN quantity = 0 THEN 'zero_quantity'
            WHEN entry_type IS NULL OR entry_type NOT IN ('Purchase', 'Sale', 'Transfer', 'Positive Adjmt.', 'Negative Adjmt.')
              THEN 'unknown_entry_type' END AS reason
FROM ranked WHERE rn = 1
