"""File jobs: CSV export and re-import of reviews, and loading a folder of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.schemas import TABLES
from bazaarlens.session import run_dir
from bazaarlens.sources.csv import read_csv, read_csv_dir, write_csv
from bazaarlens.sources.tables import read_table, table_shapes


def reviews_csv_roundtrip(spark: SparkSession, tables_dir: str,
                          folder: str | None = None) -> DataFrame:
    """Write the reviews as a folder of CSV files and read the folder back.

    Every value survives: multi-line and quoted comments, edge spaces, and an
    empty comment distinct from a missing one.
    """
    folder = folder or f"{run_dir(spark, 'reviews_csv_roundtrip')}/csv"
    write_csv(read_table(spark, tables_dir, "order_reviews"), folder)
    return read_csv(spark, folder, TABLES["order_reviews"])


def csv_folder_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Register every CSV file of ``folder`` as a table named after the file.

    Files named like a marketplace table are read with its declared schema;
    others have their types inferred. Returns each table's shape.
    """
    return table_shapes(read_csv_dir(spark, folder, schemas=TABLES))
