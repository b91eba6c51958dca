"""Landing folders: the raw records of one refresh, as CSV (paged feeds) or Parquet (items).

Every landing replaces its whole folder, so stale files of an earlier run never survive and a
second landing never adds to the first.

CSV is written and read with the options that make values round-trip exactly: quotes are
escaped by doubling them, leading and trailing white space is kept on write and on read, line
breaks inside values are quoted and read back with ``multiLine``, NULL is an empty unquoted
field and the empty string is ``""``. Reads declare the schema (all text) and check that every
file's header matches it by name and position, so a file with reordered columns fails the
read instead of shifting values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import workspace
from tessera.sources.layers import COMPRESSION

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# On read, an unquoted empty field is NULL and a quoted one ("") the empty string. Spark turns
# any value equal to ``nullValue`` into NULL, so it is set to a character that the parser only
# substitutes for an unquoted empty field.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def write_csv_landing(
    records: DataFrame,
    path: str,
    columns: Sequence[str],
    partition_column: str | None = "page_offset",
    order_column: str | None = "record_no",
    encoding: str = "UTF-8",
) -> None:
    """Write records as header CSV; with ``partition_column`` set, one file per partition value.

    ``columns`` are written in order, under their own names, as the CSV header. Rows are
    hash-partitioned on ``partition_column`` so that each value lands in one file, in
    ``order_column`` order. The folder is replaced as a whole.
    """
    cols = [F.col(c) for c in columns]
    if partition_column:
        out = (
            records.select(partition_column, *( [order_column] if order_column else []), *cols)
            .repartition(partition_column)
            .sortWithinPartitions(partition_column, *([order_column] if order_column else []))
            .select(partition_column, *cols)
        )
        writer = out.write.partitionBy(partition_column)
    else:
        writer = records.select(*cols).write
    (
        writer.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("encoding", encoding)
        .csv(path)
    )


def read_csv_landing(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read a CSV landing folder as text columns named by its header.

    Fails if a file's header is not exactly ``columns`` in order. Partition folders such as
    ``page_offset=500`` come back as a column.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .options(**_CSV_READ_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("encoding", encoding)
        .csv(path)
    )


def write_parquet_landing(records: DataFrame, path: str) -> None:
    """Write records as one Parquet dataset, replacing the folder; nesting is kept as is."""
    records.write.mode("overwrite").parquet(path, compression=COMPRESSION)


def read_parquet_landing(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    skip_corrupt: bool = False,
) -> DataFrame:
    """Read a Parquet landing folder.

    Unreadable files fail the read unless ``skip_corrupt`` is set, which applies to this read
    only (not to the session).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if skip_corrupt:
        reader = reader.option("ignoreCorruptFiles", "true")
    return reader.parquet(path)


def skipped_files(spark: SparkSession, path: str, scanned: DataFrame) -> DataFrame:
    """Files of a Parquet folder that a corrupt-tolerant scan skipped in whole or part: ``file_path``.

    ``scanned`` is the tolerant scan of ``path``. The rows it gives of each file are compared with
    the number in the file's footer, which a scan without columns reports. Files that show in
    neither scan are opened one by one, so that a valid but empty file is not reported.
    """
    file = F.col("_metadata.file_path").alias("file_path")
    # the digest makes the scan decode every column, as damage may lie in any of them
    read = scanned.groupBy(file).agg(F.count(F.lit(1)).alias("n_read"), F.bit_xor(F.xxhash64(*scanned.columns)).alias("digest"))
    footers = spark.read.schema(scanned.schema).option("ignoreCorruptFiles", "true").parquet(path)
    stated = footers.groupBy(file).agg(F.count(F.lit(1)).alias("n_stated"))
    listed = spark.createDataFrame([(f,) for f in workspace.list_files(spark, path)], "file_path string")
    short = listed.join(stated, "file_path", "left").join(read, "file_path", "left").where(
        "n_stated is null or digest is null or n_read < n_stated"
    )
    bad = []
    for row in short.select("file_path", "n_stated").collect():
        try:
            damaged = row["n_stated"] is not None or not spark.read.parquet(row["file_path"]).schema
        except Exception:
            damaged = True
        if damaged:
            bad.append(row["file_path"])
    return spark.createDataFrame([(b,) for b in sorted(bad)], "file_path string")


def read_csv_as_landed(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a CSV landing folder with whatever header it has, every column as text.

    Used by the landing checks, which must see the header names exactly as landed.
    """
    return (
        spark.read.options(**_CSV_READ_OPTIONS)
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .option("mode", "FAILFAST")
        .option("encoding", encoding)
        .csv(path)
    )
