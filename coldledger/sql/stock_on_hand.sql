-- uses: unique_ledger
SELECT item_no AS "ItemNo", customer_no AS "PrimaryCustomerNo", SUM(quantity) AS "Quantity"
FROM unique_ledger
GROUP BY item_no, customer_no
