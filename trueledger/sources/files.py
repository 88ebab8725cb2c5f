"""File scans and sinks.

CSV is the delivery format of the raw feeds and the export format of the cleaning jobs;
Parquet is the storage format of every layer. Scans never infer types unless asked: a
production read of a dirty feed takes the delivered text and lets the silver layer type it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def csv_scan_quoted(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header, every value as the text that was delivered.

    Cells may hold commas, doubled quotes, line breaks and outer spaces. An empty cell is null
    and a quoted empty one is ``''``. Lines end with a line feed, as :func:`csv_sink` writes them.
    A file is read by one task, so large deliveries should come in several files.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    # The mark for null must differ from '', or quoted empty cells would be null as well.
    return reader.option("lineSep", "\n").option("nullValue", "\0").csv(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ingest_with_lineage(df: DataFrame) -> DataFrame:
    """Adds ``_ingested_at`` (load time) and ``_source_file`` (file the row came from).

    The file name comes from the hidden ``_metadata`` column of file-based sources, so it is
    exact per row and costs no extra scan.
    """
    return df.select(
        "*",
        F.current_timestamp().alias("_ingested_at"),
        F.col("_metadata.file_name").alias("_source_file"),
    )


def csv_sink(df: DataFrame, path: str, header: bool = True, rows_per_file: int = 0) -> None:
    """Overwrites ``path`` with CSV part files; quotes inside values are doubled, and spaces
    around values are kept. ``rows_per_file`` (0: no limit) lets many tasks read the files later."""
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("escape", '"')
        .option("maxRecordsPerFile", rows_per_file)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def parquet_sink(df: DataFrame, path: str) -> None:
    """Overwrites ``path`` with a Parquet dataset."""
    df.write.mode("overwrite").parquet(path)
