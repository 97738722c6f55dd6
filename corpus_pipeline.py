"""From raw documents to packed training sequences: five stages, each over all that the one before kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import saved
from eventlens.llm.language import UNKNOWN, fit_language_filters, identify_language
from eventlens.llm.packing import copy_cluster, pack_documents
from eventlens.llm.quality import passes, quality_ledger
from eventlens.llm.repeats import remove_repeats
from eventlens.llm.simhash import simhash_components

_ROW, _KEY = "_row", "_key"


def _whole(docs: DataFrame) -> DataFrame:
    """The rows with all their columns also in one struct, which an operator can carry as their id."""
    return docs.select("text", F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias(_ROW))


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter in them, whose language nothing can tell, and name the language where it was missing."""
    found = identify_language(_whole(docs), fit_language_filters(docs), _ROW).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*(F.coalesce(F.col(f"{_ROW}.lang"), "lang_pred").alias(c) if c == "lang" else F.col(f"{_ROW}.`{c}`") for c in docs.columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the web policy."""
    return quality_ledger(_whole(docs), _ROW).where(passes("web-1")).select(f"{_ROW}.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of repeated rows."""
    keyed = docs.withColumn(_KEY, F.struct("doc_id", F.xxhash64("text")))
    first = simhash_components(keyed, id_column=_KEY).where(F.col(_KEY) == F.col("component_id")).select(_KEY)
    return keyed.join(first, _KEY, "left_semi").dropDuplicates([_KEY]).drop(_KEY)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes that occur elsewhere; characters that a cut splits go with them."""
    left = remove_repeats(docs, carried=tuple(c for c in docs.columns if c != "text"))
    text = F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.select(*(changed[c].alias(c) if c in changed else F.col(f"row.`{c}`") for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document in training sequences of 32,768 bytes."""
    return pack_documents(docs, F.octet_length("text"), copy_cluster(F.col("text")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_languages),
    ("quality", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
