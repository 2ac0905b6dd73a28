SELECT * FROM lineage_rows
