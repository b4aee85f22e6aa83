"""Writers for CSV, Parquet, workbooks and delivery bundles."""
