"""Output storage: Parquet folders, merge target tables and the shared work folder."""
