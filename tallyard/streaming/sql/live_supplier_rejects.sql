SELECT * FROM supplier_rejects_mart
