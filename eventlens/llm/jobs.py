"""Jobs over a folder of tables: each reads a whole table, applies one operator and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.alignment import align_tokenizers
from eventlens.llm.centroids import cluster_vectors
from eventlens.llm.extract import extract_main_text
from eventlens.llm.language import fit_language_filters, identify_language
from eventlens.llm.lattice import score_texts
from eventlens.llm.neighbours import nearest_neighbours
from eventlens.llm.packing import copy_cluster, pack_documents
from eventlens.llm.quality import MEASURES, mask, passes, quality_ledger, BASE
from eventlens.llm.repeats import remove_repeats
from eventlens.llm.sequences import pack_examples
from eventlens.llm.simhash import simhash_components
from eventlens.llm.subwords import decode_subwords, encode_subwords, read_model
from eventlens.llm.warc import archive_and_read

#: Files of the vocabularies in the folder of tokenizers: a SentencePiece model, and a byte-level vocabulary as ranks.
VOCABULARY, BYTE_RANKS = "piece_bpe_32k.model", "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _model(folder: str | None, name: str = VOCABULARY) -> bytes:
    return read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def fold(id_column: str, folds: int) -> Column:
    """The part of a fixed split that a row belongs to."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one, by inner product."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), "id % 20 = 0")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that also occur elsewhere."""
    left = remove_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def subword_encoding_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Subword ids of every document with a tenth of the merges skipped, and whether they decode to its exact text."""
    model, docs = _model(tokenizers), _table(spark, folder, "documents")
    encoded = encode_subwords(docs.withColumn("doc_id", F.struct("doc_id", F.xxhash64("text").alias("hash"))), model)
    decoded = decode_subwords(encoded, model)
    return decoded.select("doc_id.doc_id", "ids", F.size("ids").alias("n_ids"), (F.xxhash64(F.nullif("text", F.lit(""))) == F.col("doc_id.hash")).alias("lossless"))


def document_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs, held_out = _table(spark, folder, "documents"), fold("doc_id", 4) == 2
    found = identify_language(docs, fit_language_filters(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_likelihood_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Log probability of every document under a subword model of six sevenths of them."""
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    scored = score_texts(_table(spark, folder, "documents"), ~held_out, _model(tokenizers))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality_job(spark: SparkSession, folder: str, policy: str = "web-1") -> DataFrame:
    """Measures of every document, the rules it fails, and whether the policy keeps it."""
    base_failed = F.col("failures").bitwiseAND(F.lit(mask(BASE)).cast("long")) != 0
    return quality_ledger(_table(spark, folder, "documents")).select("doc_id", *MEASURES, "failures", base_failed.alias("base_failed"), (~base_failed & passes(policy)).alias("kept"))


def page_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the pages' WARC archives, as read back from them."""
    number = lambda urn: F.expr(f"try_cast(regexp_extract({urn}, ':(-?[0-9]+)>', 1) as long)")
    return archive_and_read(_table(spark, folder, "pages")).where("fault is null").select(
        number("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )


def simhash_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash_components(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, folder, "pages"))


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 32,768 bytes."""
    docs = _table(spark, folder, "documents")
    return pack_documents(docs, F.octet_length("text"), copy_cluster(F.col("text")))


def vector_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings, their spread, and each vector's squared distance to its centroid."""
    return cluster_vectors(_table(spark, folder, "embeddings"))


def packed_tokens_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every document's tokens in training sequences of 1,024."""
    pieces = pack_examples(_table(spark, folder, "documents"), _model(tokenizers, BYTE_RANKS))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_tokenizers_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the byte-level vocabulary and the SentencePiece model cut every document, and how usual their links are."""
    return align_tokenizers(_table(spark, folder, "documents"), _model(tokenizers, BYTE_RANKS), _model(tokenizers))
