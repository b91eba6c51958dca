"""Layer tables (bronze, silver, gold): full-refresh tables addressed by path.

A layer write is all or nothing. Each write goes to a new version folder inside the table's
path and becomes visible only when a commit marker naming it is created, which is atomic on
Hadoop file systems. A failed or refused write therefore leaves the previous version readable,
and a job may read a layer table while writing its next version.

A table may be stored in parts, by the values of a column. A write can then replace some parts, or
add rows to them, and the files of all others stay as they are.

Layout of a table at ``path``::

    path/_commits/00000000000000000001      text: the version's name, then the folders it is read from
    path/v00000000000000000001-<id>/        the data files written by that version
    path/v00000000000000000002-<id>/_part=7 the same, of one part

An overwrite whose schema differs from the current one (names, order and types, nullability
ignored) is refused unless schema replacement is requested. With ``fmt="delta"`` the write is
handed to Delta Lake, which versions and guards the table itself.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from tessera import workspace
from tessera.steps import few_parts_unsorted, shuffles_dropped

# Old versions stay, so tables are written in the smaller of the codecs that every reader of Parquet knows.
COMPRESSION = "zstd"
_COMMITS = "_commits"
_PART = "_part"


class SchemaChangeRefused(ValueError):
    """An overwrite would change the table's schema and replacement was not requested."""


def _shape(schema: T.StructType) -> str:
    return schema.simpleString()


def _committed(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """Number of the last commit and the lines of its text; 0 and none for a new table."""
    numbers = [int(n) for n in workspace.list_names(spark, f"{path}/{_COMMITS}") if n.isdigit()]
    if not numbers:
        return 0, []
    last = max(numbers)
    return last, workspace.read_text_file(spark, f"{path}/{_COMMITS}/{last:020d}").splitlines()


def _part(folder: str) -> str | None:
    """The part that a folder of a table holds; None for the folder that holds only the schema."""
    return folder.partition(f"/{_PART}=")[2] or None


def layer_exists(spark: SparkSession, path: str) -> bool:
    return _committed(spark, path)[0] > 0


def layer_parts(spark: SparkSession, path: str) -> dict[str, int]:
    """The parts of a table stored in parts, and the number of folders of each."""
    return Counter(filter(None, map(_part, _committed(spark, path)[1][1:])))


def has_batch(spark: SparkSession, path: str, label: str) -> bool:
    """True if a committed version of the table has the label."""
    for version in workspace.list_names(spark, path):
        if version.endswith(f"-{label}"):
            commit = f"{path}/{_COMMITS}/{version[1:21]}"
            if workspace.path_exists(spark, commit) and workspace.read_text_file(spark, commit).startswith(version):
                return True
    return False


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet", parts: Iterable[str] | None = None) -> DataFrame:
    """The latest committed contents of a layer table, or only the given parts of it."""
    if fmt == "delta":
        return spark.read.format("delta").load(path)
    number, lines = _committed(spark, path)
    if not number:
        raise FileNotFoundError(f"no committed version in layer table {path}")
    wanted = None if parts is None else {None, *parts}
    folders = [f for f in lines[1:] if wanted is None or _part(f) in wanted]
    return spark.read.format(fmt).load([f"{path}/{f}" for f in folders])


def _checked(df: DataFrame, path: str) -> None:
    stored = _shape(read_layer(df.sparkSession, path, parts=()).schema)
    if stored != _shape(df.schema):
        raise SchemaChangeRefused(f"layer {path} has schema {stored}; refusing {_shape(df.schema)}")


def _version(number: int, label: str) -> str:
    return f"v{number:020d}-{uuid.uuid4().hex[:8]}" + (f"-{label}" if label else "")


def _commit(spark: SparkSession, path: str, number: int, version: str, folders: list[str]) -> None:
    if not workspace.write_text_file(spark, f"{path}/{_COMMITS}/{number:020d}", "\n".join([version, *folders])):
        raise RuntimeError(f"another writer committed version {number} of {path} first")


def write_layer(
    df: DataFrame, path: str, replace_schema: bool = False, fmt: str = "parquet", label: str = ""
) -> None:
    """Replace a layer table in full. A ``label`` names the batch that the version brings.

    Raises ``SchemaChangeRefused`` when the table exists with another schema and
    ``replace_schema`` is False; the table is then left unchanged.
    """
    spark = df.sparkSession
    if fmt == "delta":
        (
            df.write.format("delta").mode("overwrite")
            .option("overwriteSchema", str(replace_schema).lower())
            .save(path)
        )
        return
    number, _ = _committed(spark, path)
    if number and not replace_schema:
        _checked(df, path)
    version = _version(number + 1, label)
    with shuffles_dropped(spark):
        df.write.format(fmt).mode("errorifexists").option("compression", COMPRESSION).save(f"{path}/{version}")
    _commit(spark, path, number + 1, version, [version])


def write_parts(
    df: DataFrame, path: str, part: Column, replace: Iterable[str] = (), label: str = "", lying: DataFrame | None = None
) -> list[str]:
    """Write rows to the parts that ``part`` (plain text) puts them in; other parts keep their files.

    The parts in ``replace`` lose their stored rows first; to all others rows are added. The table's
    first write sets its schema, and one with another schema is refused. ``lying`` are more rows, which
    are read from files that each hold one part; they are written without a shuffle. Returns the folders
    written, by their names in the table.
    """
    spark = df.sparkSession
    number, lines = _committed(spark, path)
    version, gone = _version(number + 1, label), set(replace)
    if number:
        _checked(df, path)
        folders = [f for f in lines[1:] if _part(f) not in gone]
    else:
        df.limit(0).coalesce(1).write.parquet(f"{path}/{version}-schema")
        folders = [f"{version}-schema"]
    rows = df.withColumn(_PART, part).hint("rebalance", _PART)
    if lying is not None:
        rows = lying.select(*df.columns).withColumn(_PART, part).unionByName(rows)
    with shuffles_dropped(spark), few_parts_unsorted(spark):
        rows.write.partitionBy(_PART).parquet(f"{path}/{version}", compression=COMPRESSION)
    written = [n for n in workspace.list_names(spark, f"{path}/{version}") if n.startswith(f"{_PART}=")]
    added = [f"{version}/{n}" for n in written]
    _commit(spark, path, number + 1, version, folders + added)
    return added


class OwnFolders:
    """The folders that one job writes to a table, which it merges into again and again.

    They are deleted once neither of the last two versions is read from them. So the table takes the space of
    two versions however often it is rewritten, and a query on the version before the last finds its files.
    What other jobs wrote stays.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.folders = spark, path, set()

    def add(self, written: Iterable[str]) -> None:
        """Take note of folders just written, and delete those that are no longer read."""
        self.folders.update(written)
        number, lines = _committed(self.spark, self.path)
        if number < 3:
            return
        before = workspace.read_text_file(self.spark, f"{self.path}/{_COMMITS}/{number - 1:020d}").splitlines()
        for folder in self.folders - {*lines[1:], *before[1:]}:
            workspace.delete_written(self.spark, f"{self.path}/{folder}")
            self.folders.remove(folder)
