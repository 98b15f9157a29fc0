-- uses: entry_first_copies
SELECT entry_no, reason, posting_date, entry_type, quantity, copies
FROM entry_first_copies WHERE reason IS NOT NULL
