"""From raw documents to sampled pieces: a training corpus in five stages.

Each stage takes the session, the documents that its predecessor kept and the
data folder. All but the last return the columns of ``documents``; between stages
the rows are written as Parquet and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.mixing import mix_sources
from squall.llm.near_duplicates import near_duplicates
from squall.llm.personal_data import redact
from squall.llm.piece_sampling import encode_sampled, load_pieces
from squall.llm.quality import quality_rules
from squall.llm.queries import piece_model
from squall.llm.tables import small_side, stored
from squall.sources.tables import read_table


def without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents but those that ``verdicts`` (doc_id, kept) does not keep."""
    dropped = stored(verdicts.where(~F.col("kept")).select("doc_id"), "dropped")
    return docs.join(small_side(dropped, 16), "doc_id", "left_anti").select(*docs.columns)


def pass_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return without(docs, quality_rules(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return without(docs, near_duplicates(docs))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by their kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_by_temperature(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reads the sources by their mixing weights: rows come in the order of the
    mix, and a document of a small source may come twice."""
    mixed = mix_sources(docs, docs.columns)
    order = ["block", "mix_order"]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, piece_ids): a sampled segmentation of every document."""
    return encode_sampled(docs, load_pieces(piece_model()))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_by_temperature),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
