"""Where jobs keep the tables they write.

Jobs write to a shared folder: the one the session names in
``spark.checkpoint.dir`` (the cluster-wide checkpoint folder) unless the caller
passes another. Each run takes a fresh sub-folder, so runs never collide and
nothing written earlier is removed."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; without one, the warehouse
    folder, which a cluster also places on shared storage."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir")
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A new folder for one run of a job: under the caller's ``root`` when
    given, otherwise under the shared folder. Runs never write into a folder
    an earlier run made, so nothing written before is replaced."""
    base = root.rstrip("/") if root is not None else f"{shared_dir(spark)}/squall"
    return f"{base}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a DataFrame as Parquet and read it back: cuts the lineage, and a
    lost executor recomputes only from this table. An existing folder at
    ``path`` is an error unless ``mode`` says otherwise."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows of a range, which one task sorts: about 70 MB of minute rows.
ROWS_PER_RANGE = 200_000


def in_ranges(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` in ranges of ``keys``. Of a table with ``rows`` rows, a range holds about
    ``ROWS_PER_RANGE`` at most, however few partitions the session asks for: what a
    task sorts stays in memory as the table grows."""
    least = -(-rows // ROWS_PER_RANGE)
    if least <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartitionByRange(*keys)  # Spark may join small ranges
    return df.repartitionByRange(least, *keys)


def read_or_none(spark: SparkSession, path: str, kind: str = "parquet") -> DataFrame | None:
    """The table at ``path``, None when no rows were written there yet: a
    partitioned table without rows is a folder without files."""
    try:
        return spark.read.format(kind).load(path)
    except Exception as e:
        if any(m in str(e) for m in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


def open_file(address: str) -> pa.NativeFile:
    """A stored file for reading from any place, by its full address as Spark lists
    it. The stores are those that ``pyarrow.fs`` knows, among them HDFS and S3."""
    if address.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + address[5:].lstrip("/"))
    store, path = fs.FileSystem.from_uri(address)
    return store.open_input_file(path)
