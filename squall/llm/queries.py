"""The corpus operators applied to the tables of a data folder. Each function
takes a SparkSession and the folder and returns a DataFrame over every row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.chat_views import perspective_views
from squall.llm.collocations import collocations
from squall.llm.fingerprints import edited_fingerprints, written
from squall.llm.mixing import mix_sources
from squall.llm.near_duplicates import near_duplicates
from squall.llm.neighbours import nearest_neighbours
from squall.llm.page_text import extract_text
from squall.llm.personal_data import find_personal_data
from squall.llm.piece_sampling import encode_sampled, load_pieces
from squall.llm.quality import quality_rules
from squall.llm.repeated_text import remove_repeats
from squall.llm.web_archives import archive_pages
from squall.llm.whitening import whiten
from squall.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def piece_model(folder: str | None = None) -> str:
    """The piece vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies, linked at 80 % of shared four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=80)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def speaker_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as each of its speakers would train on it."""
    return perspective_views(read_table(spark, data_dir, "conversations"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the same text."""
    encoded = encode_sampled(read_table(spark, data_dir, "documents"), load_pieces(piece_model()))
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "lossless")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the normalised web archives."""
    return archive_pages(read_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which documents are read so that every block holds its sources by weight."""
    return mix_sources(read_table(spark, data_dir, "documents"), ["doc_id", "source"])


def listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stand in every document: counts and digest of the fixed
    patterns, and all spans including those that the classifier adds."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
              for k in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without passages that stand elsewhere too."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept_text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in its sixteen leading components, a row for each."""
    rows = whiten(read_table(spark, data_dir, "embeddings"))
    return rows.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("long"),
        F.col("value").alias("whitened"), F.get("explained", F.col("at")).alias("explained"), "identity_error")


def company_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return collocations(read_table(spark, data_dir, "documents"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and its likeness to an edited text and to the next document."""
    found = edited_fingerprints(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_chars", "edited_sha256", written("sketch").alias("fingerprint"),
                        written("edited_sketch").alias("edited_fingerprint"), "near_edited", "near_next")
