-- uses: ledger_daily_movement
SELECT m."ItemNo", m."CustomerNo", m."LocationCode", m."StorageType", m."TxnDate", c.code,
       COALESCE(u.qty_per_unit_of_measure, 0) AS conv,
       CAST(m."InQty" AS DOUBLE) / CAST(NULLIF(u.qty_per_unit_of_measure, 0) AS DOUBLE) AS "InUnits",
       CAST(m."OutQty" AS DOUBLE) / CAST(NULLIF(u.qty_per_unit_of_measure, 0) AS DOUBLE) AS "OutUnits",
       CAST(m."NetQty" AS DOUBLE) / CAST(NULLIF(u.qty_per_unit_of_measure, 0) AS DOUBLE) AS "NetUnits"
FROM ledger_daily_movement m
CROSS JOIN (VALUES ('PALLET'), ('BILL KG'), ('CASE')) AS c(code)
LEFT JOIN unit_conversions u ON u.item_no = m."ItemNo" AND u.code = c.code
