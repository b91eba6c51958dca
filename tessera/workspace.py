"""Where jobs keep the files they write, and small file-system helpers.

Jobs write landing folders, layer tables and reports below one shared root. The root is the
session's ``spark.checkpoint.dir``, which on a cluster names a folder every executor can reach.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared working folder of the session, setting one only for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.startswith("local-cluster") or not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tessera-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder below the shared root, for one run of one job."""
    return f"{shared_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_path(spark, path)
    return bool(fs.exists(jpath))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder below this root that the calling job made itself."""
    if not path.startswith(f"{shared_root(spark)}/tessera/"):
        raise ValueError(f"not a folder of a job: {path}")
    delete_written(spark, path)


def delete_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself, wherever its table lies."""
    fs, jpath = _jvm_path(spark, path)
    fs.delete(jpath, True)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Data files directly or recursively below ``path`` (names starting with _ or . skipped)."""
    fs, jpath = _jvm_path(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith(("_", ".")):
            out.append(st.getPath().toString())
    return sorted(out)


def write_text_file(
    spark: SparkSession, path: str, text: str, overwrite: bool = False, encoding: str = "UTF-8"
) -> bool:
    """Create a small text file; with ``overwrite`` off, return False if it already exists.

    Creation without overwrite is atomic on Hadoop file systems, which makes it usable as a
    commit marker.
    """
    fs, jpath = _jvm_path(spark, path)
    try:
        out = fs.create(jpath, overwrite)
    except Exception as exc:  # the file exists
        if "FileAlreadyExists" in str(exc) or "already exists" in str(exc):
            return False
        raise
    try:
        out.write(bytearray(text.encode(encoding)))
    finally:
        out.close()
    return True


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, jpath = _jvm_path(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``."""
    fs, jpath = _jvm_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath))
