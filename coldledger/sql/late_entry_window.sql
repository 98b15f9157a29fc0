-- uses: unique_ledger
SELECT CAST(extracted_at AS DATE) AS batch_day, COUNT(*) AS entries,
       COUNT(*) FILTER (WHERE CAST(posting_date AS DATE) < CAST(extracted_at AS DATE) - INTERVAL 1 DAY) AS late_entries,
       MIN(CAST(posting_date AS DATE)) AS earliest_posting_day,
       COUNT(*) FILTER (WHERE CAST(posting_date AS DATE) > CAST(extracted_at AS DATE)) AS future_entries
FROM unique_ledger GROUP BY CAST(extracted_at AS DATE)
