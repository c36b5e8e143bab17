"""Writers.  Every writer is distributed: no result is collected to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Timestamps keep their microseconds in text outputs.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet dataset (vector columns included)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              partition_by: list[str] | None = None) -> None:
    """Overwrite a CSV dataset with a header that reads back to the same rows.

    Quotes are escaped by doubling, white space is never trimmed, and empty
    strings stay distinct from nulls, so free text with commas, quotes and
    newlines round-trips when read back with ``multiLine``.  ``single_file``
    is for reports of bounded size (one row per segment or cluster); row-level
    outputs stay partitioned.  A globally sorted DataFrame is written in range
    order, so its part files concatenate to the sorted report.
    """
    if single_file:
        df = df.coalesce(1)
    writer = (df.write.mode("overwrite")
              .option("header", True)
              .option("escape", '"')
              .option("quoteAll", False)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("emptyValue", '""')
              .option("timestampFormat", TIMESTAMP_FORMAT)
              .option("encoding", "UTF-8"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_json_lines(df: DataFrame, path: str, column: str | None = None) -> None:
    """Write JSON lines.

    With ``column`` the named string column already holds one JSON document
    per row and is written verbatim; otherwise rows are serialised with nulls
    kept.
    """
    if column is not None:
        df.select(column).write.mode("overwrite").text(path)
    else:
        df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               column_types: str | None = None) -> None:
    """Replace the contents of a database table.

    With ``truncate`` the existing table definition (for example its primary
    key) is kept and only the rows are replaced; a table that does not exist
    yet is created with ``column_types``.  Errors propagate to the caller.
    """
    writer = (df.write.mode("overwrite")
              .option("truncate", True))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})
