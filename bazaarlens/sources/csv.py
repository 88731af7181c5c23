"""CSV files that round-trip every text value.

Comments hold line breaks (``\\n`` and ``\\r\\n``), quotes, commas, edge spaces
and empty strings. Writing quotes such values and doubles inner quotes; an
empty string is written as ``""`` and a null as nothing, and reading maps the
two back apart. Leading and trailing spaces are kept on both sides. A text
value consisting of exactly one NUL character is the one value that reads back
as null. Multi-line files cannot be split, so each file is one read task: write
many files rather than one big one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NULL_ON_READ = "\u0000"

_COMMON = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a folder of CSV files with a header row."""
    (df.write.mode(mode).options(**_COMMON)
       .option("nullValue", "").option("emptyValue", '""').csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = True) -> DataFrame:
    """Read CSV written by :func:`write_csv` (or any RFC 4180 file with a header).

    Without ``schema`` the column types are inferred, which reads the data twice.
    """
    reader = (spark.read.options(**_COMMON).option("multiLine", str(multi_line).lower())
              .option("nullValue", _NULL_ON_READ).option("emptyValue", ""))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def list_csv_tables(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the tables directly inside ``folder``, sorted: files ``*.csv``, and folders so named that hold some.

    Listing goes through the file source (only the ``path`` column is read), so
    it works on any file system Spark can read.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    base = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
               .option("recursiveFileLookup", "true").load(folder).select("path"))
    inside = [r.path[len(base) + 1:].split("/") for r in listing.collect()]
    return sorted({f"{base}/{names[0]}" for names in inside if len(names) <= 2 and names[0].endswith(".csv")})


def read_csv_dir(spark: SparkSession, folder: str,
                 schemas: dict[str, T.StructType] | None = None,
                 register: bool = True) -> dict[str, DataFrame]:
    """Read every CSV file of ``folder``, or folder of such files, as its own table, named after it.

    Tables are not unioned. Each is registered as a temp view under its name.
    ``schemas`` may declare the types of some tables; the others are inferred.
    """
    out = {}
    for path in list_csv_tables(spark, folder):
        name = path.rsplit("/", 1)[-1][: -len(".csv")]
        df = read_csv(spark, path, (schemas or {}).get(name))
        if register:
            df.createOrReplaceTempView(name)
        out[name] = df
    return out
