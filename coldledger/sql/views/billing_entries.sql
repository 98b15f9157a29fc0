-- uses: unique_ledger
-- Entries of the billing roll-forward: allow-listed depositor, open item.
SELECT e.entry_no, e.item_no, e.customer_no, e.location_code, e.storage_type, e.posting_date, e.quantity
FROM unique_ledger e
WHERE e.customer_no IN (SELECT code FROM report_lists WHERE list_name = 'billing_customers')
  AND e.item_no IN (SELECT item_no FROM stock_items WHERE blocked = 0)
