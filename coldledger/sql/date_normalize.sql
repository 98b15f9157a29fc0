-- uses: unique_ledger
SELECT CAST(posting_date AS DATE) AS posting_day, strftime(CAST(posting_date AS DATE), '%Y-%m-%d') AS day_text,
       COUNT(*) AS entries
FROM unique_ledger GROUP BY CAST(posting_date AS DATE)
