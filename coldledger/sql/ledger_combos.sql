-- uses: ledger_prior_balance, ledger_daily_movement
SELECT "ItemNo", "CustomerNo", "LocationCode", "StorageType" FROM ledger_prior_balance
UNION
SELECT "ItemNo", "CustomerNo", "LocationCode", "StorageType" FROM ledger_daily_movement
