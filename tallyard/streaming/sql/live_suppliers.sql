SELECT * FROM clean_suppliers
