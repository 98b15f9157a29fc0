-- The ledger with each entry once: its first delivered copy (smallest extracted_at).
SELECT entry_no, item_no, customer_no, location_code, storage_type, posting_date, entry_type,
       quantity, quantity_in_pallets, document_no, extracted_at
FROM ledger_entries
QUALIFY ROW_NUMBER() OVER (PARTITION BY entry_no ORDER BY extracted_at) = 1
