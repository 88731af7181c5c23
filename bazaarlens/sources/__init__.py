"""Reading and writing the marketplace tables: Parquet with declared schemas, and CSV."""

from bazaarlens.sources.csv import read_csv, read_csv_dir, write_csv
from bazaarlens.sources.tables import load_tables, read_table, table_shapes

__all__ = ["read_csv", "read_csv_dir", "write_csv", "load_tables", "read_table", "table_shapes"]
