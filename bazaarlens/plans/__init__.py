"""End-to-end jobs. Each takes a Spark session and the folder holding the
marketplace Parquet tables, and returns its result as a DataFrame; jobs that
must store a table write it below the session's shared checkpoint folder."""
