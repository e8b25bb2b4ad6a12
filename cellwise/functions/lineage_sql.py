"""Reference SQL (DuckDB) for stamping lineage on the device inventory."""

LINEAGE_STAMP_SQL = """
SELECT *, TIMESTAMP '2024-07-01 00:00:00' AS _ingestion_timestamp,
       'sql_warehouse' AS _source_system, 'dbo.DeviceInventory' AS _source_table
FROM device_inventory
"""
