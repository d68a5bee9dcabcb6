"""Readers for the provider's raw delimited files: minute observations,
station lists, daily observations, and keyed tables such as hand labels.

Column layouts are parameters: the provider defines them, and a reader only
maps positions to names and types. Every reader is one distributed scan of
all matching files; the file a row came from is taken from the scan's hidden
``_metadata`` column, never by listing files on the driver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The provider's token for a missing value.
MISSING = "####"
# Minute files name their station as six digits after "Data_".
STATION_IN_NAME = r"Data_([0-9]{6})"
CORRUPT = "_corrupt_record"


def _strings(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def _typed(df: DataFrame, schema: StructType, blank_number: float | None = None) -> DataFrame:
    """Trims every field. The missing-value token is NULL everywhere; blank
    text in typed columns is NULL (or ``blank_number``), and values that do
    not parse become NULL (``try_cast``); other text stays text."""
    out = []
    for f in schema.fields:
        v = F.trim(F.col(f.name))
        if isinstance(f.dataType, StringType):
            out.append(F.when(v != MISSING, v).alias(f.name))
        else:
            typed = F.when((v != "") & (v != MISSING), v).try_cast(f.dataType)
            if blank_number is not None:
                blank = F.coalesce(v, F.lit("")) == ""
                typed = F.when(blank, F.lit(blank_number).cast(f.dataType)).otherwise(typed)
            out.append(typed.alias(f.name))
    return df.select(*out, *[c for c in df.columns if c.startswith("_")])


def read_minute_obs(spark: SparkSession, paths: str | list[str], layout: StructType,
                    glob: str = "HD01D_Data_*") -> DataFrame:
    """Minute files: one header row (replaced by ``layout``), padded fields
    and ``####`` for missing values. Adds the station number from the file
    name, the file path as ``source_file`` and its modification time as
    ``received_at``. A row that does not fit the layout keeps its raw text in
    ``_corrupt_record`` (see :func:`split_malformed`)."""
    schema = StructType(_strings(layout).fields + [StructField(CORRUPT, StringType(), True)])
    raw = (spark.read.schema(schema).option("header", True).option("nullValue", MISSING)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
           .option("pathGlobFilter", glob).csv(paths)
           .select("*", "_metadata.file_path", "_metadata.file_name",
                   "_metadata.file_modification_time"))
    typed = _typed(raw.withColumnRenamed("file_path", "_file_path")
                   .withColumnRenamed("file_name", "_file_name")
                   .withColumnRenamed("file_modification_time", "_file_time"), layout)
    return typed.select(
        *layout.fieldNames(),
        F.regexp_extract("_file_name", STATION_IN_NAME, 1).cast("int").alias("file_station"),
        F.col("_file_path").alias("source_file"),
        F.col("_file_time").cast("timestamp_ntz").alias("received_at"),
        F.col(CORRUPT),
    )


def split_malformed(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, malformed rows): a row is malformed when the scan could
    not fit it to the layout. Apply it to the stored scan (for example the
    table an ingest writes): Spark refuses queries that read nothing but the
    corrupt-record column straight from raw files."""
    bad = F.col(CORRUPT).isNotNull()
    return rows.filter(~bad).drop(CORRUPT), rows.filter(bad).select("source_file", CORRUPT)


def read_stations(spark: SparkSession, paths: str | list[str], layout: StructType,
                  skip_first_line: bool = False, blank_number: float | None = None) -> DataFrame:
    """Headerless station lists. Text is trimmed; blank numbers are NULL (or
    ``blank_number``, as one published variant of the list reads them); text
    such as ``NA`` in a text column stays text. The daily network's list has
    a first line to skip."""
    raw = spark.read.schema(_strings(layout)).option("header", skip_first_line).csv(paths)
    return _typed(raw, layout, blank_number)


def read_daily_obs(spark: SparkSession, paths: str | list[str], layout: StructType) -> DataFrame:
    """Daily observation files with one header row replaced by ``layout``;
    fields are trimmed and typed like the station lists."""
    raw = spark.read.schema(_strings(layout)).option("header", True).csv(paths)
    return _typed(raw, layout)


def read_keyed_csv(spark: SparkSession, paths: str | list[str], schema: StructType, most_columns: int = 64) -> DataFrame:
    """CSV files with a header each, as one table: every value is found by the column
    name in its own file's header, so files may differ in the order and number of
    their columns. A column that a file lacks is null, and others are left out, such as
    an unnamed index. Texts keep blanks, quotes and line breaks; empty ones are null.
    ``_file`` names the file of each row. A file with more than ``most_columns``
    columns is an error."""
    cells = StructType([StructField(f"c{i}", StringType()) for i in range(most_columns + 1)])
    rows = (spark.read.schema(cells).option("multiLine", True).option("escape", '"').option("lineSep", "\n").csv(paths)
            .select(F.array(*cells.fieldNames()).alias("_cells"), F.col("_metadata.file_path").alias("_file"),
                    F.monotonically_increasing_id().alias("_row")))
    # a file with line breaks inside texts is read by one task, in order: its first row is the header
    headers = rows.groupBy("_file").agg(F.min_by("_cells", "_row").alias("_header"), F.min("_row").alias("_first"))
    headers = headers.where(F.get("_header", F.lit(most_columns)).isNull() | F.raise_error(F.concat(
        F.lit(f"more than {most_columns} columns: "), "_file")).isNull())
    value = {f.name: F.nullif(F.get("_cells", F.array_position("_header", F.lit(f.name)).cast("int") - 1), F.lit(""))
             for f in schema.fields}
    return rows.join(headers, "_file").where("_row > _first").select(
        *[value[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields], "_file")


def union_frames(frames: list[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; a column missing from a frame is
    NULL there, and duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
