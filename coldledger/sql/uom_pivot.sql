SELECT item_no AS "ItemNo",
  MAX(CASE WHEN code = 'PALLET' THEN CAST(qty_per_unit_of_measure AS DECIMAL(19,2)) END) AS "PalletConv",
  MAX(CASE WHEN code = 'KG' THEN CAST(qty_per_unit_of_measure AS DECIMAL(19,2)) END) AS "KGConv",
  MAX(CASE WHEN code = 'CASE' THEN CAST(qty_per_unit_of_measure AS DECIMAL(19,2)) END) AS "CASEConv",
  MAX(CASE WHEN code = 'CRATE' THEN CAST(qty_per_unit_of_measure AS DECIMAL(19,2)) END) AS "CRATEConv",
  MAX(CASE WHEN code = 'BILL KG' THEN CAST(qty_per_unit_of_measure AS DECIMAL(19,2)) END) AS "BILLKGConv",
  MAX(CASE WHEN code = 'BAG' THEN CAST(qty_per_unit_of_measure AS DECIMAL(19,2)) END) AS "BAGConv",
  MAX(CASE WHEN code = 'BOTTLE' THEN CAST(qty_per_unit_of_measure AS DECIMAL(19,2)) END) AS "BOTTLEConv",
  MAX(CASE WHEN code = 'BOX' THEN CAST(qty_per_unit_of_measure AS DECIMAL(19,2)) END) AS "BOXConv",
  MAX(CASE WHEN code = 'BUCKET' THEN CAST(qty_per_unit_of_measure AS DECIMAL(19,2)) END) AS "BUCKETConv",
  MAX(CASE WHEN code = 'DRUM' THEN CAST(qty_per_unit_of_measure AS DECIMAL(19,2)) END) AS "DRUMConv",
  MAX(CASE WHEN code = 'EACH' THEN CAST(qty_per_unit_of_measure AS DECIMAL(19,2)) END) AS "EACHConv",
  MAX(CASE WHEN code = 'NOS' THEN CAST(qty_per_unit_of_measure AS DECIMAL(19,2)) END) AS "NOSConv",
  MAX(CASE WHEN code = 'PCS' THEN CAST(qty_per_unit_of_measure AS DECIMAL(19,2)) END) AS "PCSConv",
  MAX(CASE WHEN code = 'PKT' THEN CAST(qty_per_unit_of_measure AS DECIMAL(19,2)) END) AS "PKTConv"
FROM unit_conversions
GROUP BY item_no
