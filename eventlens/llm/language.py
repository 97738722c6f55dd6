"""Language identification with one Bloom filter per language, stored bit-sliced.

Row ``i`` of the table holds bit ``i`` of every language's filter side by side,
so the AND of the rows an n-gram hashes to is the set of all languages that
contain it. A text's score for a language is the share of its n-grams found
there, after the hits that the filter's false positives explain are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.arrays import LOWER, as_text, column, flat, mixed, output, result_type, steps

UNKNOWN = "und"
GRAM = 5

#: Bytes as n-grams see them: letters in lower case, everything else in ASCII as a space.
_FOLD = LOWER.copy()
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32
_BLANK = int.from_bytes(b" " * GRAM, "big")


@dataclass(frozen=True)
class LanguageFilters:
    """``rows[i]`` has bit ``l`` set if bit ``i`` of the filter of ``languages[l]`` is set. Each 64 languages have a word of the row."""

    languages: tuple[str, ...]
    rows: np.ndarray
    hashes: int

    def false_rates(self) -> np.ndarray:
        """Chance that an n-gram a language lacks is found in its filter."""
        return np.array([np.mean((self.rows[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)) ** self.hashes for i in range(len(self.languages))])

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """Bitmask of the languages that contain each n-gram, one word for each 64 of them."""
        found = np.full((len(grams), self.rows.shape[1]), np.iinfo(np.uint64).max, np.uint64)
        for at in _positions(grams, self.hashes, len(self.rows)):
            found &= self.rows[at]
        return found

    def hits(self, grams: np.ndarray, texts: np.ndarray, many: int) -> np.ndarray:
        """For every language, how many n-grams of each of ``many`` texts it contains."""
        out, found = np.zeros((len(self.languages), many), np.int64), self.containing(grams)
        for word in range(found.shape[1]):
            at = np.flatnonzero(found[:, word])
            own, of = found[at, word], texts[at]
            for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                out[i] = np.bincount(of[own >> np.uint64(i % 64) & np.uint64(1) == 1], minlength=many)
        return out


def _positions(grams: np.ndarray, hashes: int, size: int) -> Iterator[np.ndarray]:
    h = mixed(grams + np.uint64(1))
    low, high = h & np.uint64(0xFFFFFFFF), h >> np.uint64(32) | np.uint64(1)
    for i in range(hashes):
        yield (low + np.uint64(i) * high) & np.uint64(size - 1)


def _grams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram of the padded texts that holds a letter, and the number of its text."""
    padded = pc.binary_join_element_wise(pa.scalar("  ", pa.large_string()), as_text(column(batch, "text")), pa.scalar("  ", pa.large_string()), pa.scalar("", pa.large_string()))
    data, offsets = flat(padded)
    data = _FOLD[data]
    grams = np.zeros(len(data) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        grams = grams << np.uint64(8) | data[i : len(data) - GRAM + 1 + i]
    whole = grams != _BLANK
    for i in range(1, GRAM):  # n-grams that run into the next text
        whole[offsets[1:-1] - i] = False
    at = np.flatnonzero(whole)
    return grams[at], np.searchsorted(offsets, at, "right") - 1


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])
    for batch in steps(batches):
        grams, texts = _grams(batch)
        langs = column(batch, "lang").dictionary_encode()
        codes = langs.indices.to_numpy(zero_copy_only=False)[texts]
        for code, lang in enumerate(langs.dictionary):
            found, n = np.unique(grams[codes == code], return_counts=True)
            yield output(schema, pa.repeat(pa.scalar(lang.as_py(), pa.string()), len(found)), found.astype(np.int64), n)


def fit_language_filters(labelled: DataFrame, sample_per_language: int = 4000, grams_per_language: int = 20_000, bits: int = 18, hashes: int = 3) -> LanguageFilters:
    """Learn the filters from rows ``text, lang``; rows without a language are ignored.

    Each filter holds the most frequent n-grams of about ``sample_per_language``
    distinct texts, which texts' own hashes choose. A language with fewer gives all of
    them, however often they repeat. What reaches the driver is bounded by
    ``grams_per_language`` times the number of languages.
    """
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null")
    sizes = dict(labelled.groupBy("lang").agg(F.approx_count_distinct("text")).collect())
    languages = tuple(sorted(sizes))
    rows = np.zeros((1 << bits, -(-len(languages) // 64)), np.uint64)
    if languages:
        share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, sample_per_language / max(1, sizes[lang])))))
        sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()
        counts = sample.mapInArrow(_gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
        top = counts.withColumn("rank", rank).where(F.col("rank") <= grams_per_language)
        for row in top.groupBy("lang").agg(F.collect_list("gram").alias("grams")).toLocalIterator():
            word, bit = divmod(languages.index(row["lang"]), 64)
            for at in _positions(np.array(row["grams"], np.uint64), hashes, len(rows)):
                rows[at, word] |= np.uint64(1 << bit)
    return LanguageFilters(languages, rows, hashes)


def identify_language(docs: DataFrame, filters: LanguageFilters, id_column: str = "doc_id") -> DataFrame:
    """``id_column, lang_pred, score`` for every row of ``docs``.

    ``lang_pred`` is ``und`` with score 0 if the text is null, empty or has no
    letter, or if no language was learned. Equal scores go to the language that is
    first in the alphabet. Repeated rows give repeated results.
    """
    languages, false = filters.languages, filters.false_rates()
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # bounded by the size of the table of bits
    schema = pa.schema([("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            grams, texts = _grams(batch)
            n = np.bincount(texts, minlength=batch.num_rows)
            hits = shared.value.hits(grams, texts, batch.num_rows)
            share = np.clip((hits / np.maximum(n, 1) - false[:, None]) / (1 - false[:, None]), 0, 1)
            best = share.argmax(axis=0)
            known = column(batch, "letters").to_numpy(zero_copy_only=False).astype(bool)
            pred = pa.array(np.where(known, np.array(languages, object)[best], UNKNOWN), pa.string())
            got = column(batch, "id")
            yield pa.RecordBatch.from_arrays([got, pred, pa.array(np.where(known, share.max(axis=0), 0.0))], schema=pa.schema([pa.field("id", got.type), *schema]))

    rows = docs.select(F.col(id_column).alias("id"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if not languages:
        return rows.select(F.col("id").alias(id_column), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(predict, result_type(docs, id_column, "lang_pred string, score double")).withColumnRenamed("id", id_column)
