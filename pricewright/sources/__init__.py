"""Reading and writing tables: Parquet, strict CSV, versioned exports and replaceable snapshots."""
