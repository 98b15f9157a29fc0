SELECT code, COUNT(*) AS rows, COUNT(DISTINCT item_no) AS items, COUNT(*) - COUNT(DISTINCT item_no) AS duplicate_rows,
       COUNT(*) FILTER (WHERE qty_per_unit_of_measure = 0) AS zero_factor
FROM unit_conversions GROUP BY code
