"""Quality rules as a ledger: measure each text once, store which rules failed as bits, decide later.

Policies are versioned sets of rules. Applying one, or asking what it would keep
without one of its rules, reads the ledger's bits and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import SPACE, as_text, column, flat, output, per_text, result_type, running, span_hash, steps, word_spans

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters")

#: Each rule's failure, over the measures. A rule's bit is its place here: add rules at the end only.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 and 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "few_letters": "2 * n_letters < word_chars",
}

BASE = ("too_few_words", "repeated_windows")

#: Named versions of the filter; a published version never changes.
POLICIES = {"base-1": BASE, "web-1": tuple(RULES)}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LETTER = np.zeros(256, bool)
_LETTER[[b for b in range(256) if chr(b).isascii() and chr(b).isalpha() or b >= 0xC0]] = True
_LEAD = (np.arange(256) & 0xC0) != 0x80
_WINDOW = 5


def _repeated(hashes: np.ndarray, texts: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur twice or more in their text, and how many of each text's items are repeats of an earlier one."""
    order = np.argsort(hashes ^ seed[texts], kind="stable")
    sorted_ = (hashes ^ seed[texts])[order]
    again = np.zeros(len(order) + 1, bool)
    again[1:-1] = sorted_[1:] == sorted_[:-1]
    twice = np.zeros(len(order), bool)
    twice[order] = again[:-1] | again[1:]
    return twice, np.bincount(texts[order[again[:-1]]], minlength=len(seed))


def _measure(batch: pa.RecordBatch) -> list[np.ndarray]:
    data, offsets = flat(as_text(column(batch, "text")))
    n = batch.num_rows
    starts, ends, texts = word_spans(data, offsets)
    total = running(data)
    seed = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    cuts = cuts if len(cuts) > 1 else np.array([0, 0])
    line_starts, line_ends = cuts[:-1], cuts[1:].copy()
    line_ends[(line_ends > line_starts) & (data[line_ends - 1] == 10 if len(data) else False)] -= 1
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_texts = np.searchsorted(offsets, line_starts, "right") - 1
    dup_lines = _repeated(span_hash(total, line_starts, line_ends), line_texts, seed)[1]

    covered = np.zeros(len(starts) + 1, np.int64)
    if len(starts) >= _WINDOW:
        at = np.flatnonzero(texts[_WINDOW - 1 :] == texts[: len(texts) - _WINDOW + 1])
        windows = span_hash(running(span_hash(total, starts, ends)), at, at + _WINDOW)
        at = at[_repeated(windows, texts[at], seed)[0]]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + _WINDOW, -1)
    repeat_words = np.bincount(texts[np.cumsum(covered)[:-1] > 0], minlength=n)
    words = np.bincount(texts, minlength=n)
    inside = _LEAD[data] & ~SPACE[data]
    return [words, per_text(inside, offsets), per_text(_SYMBOL[data], offsets), dup_lines, repeat_words, np.bincount(line_texts, minlength=n), per_text(_LETTER[data], offsets)]


def quality_ledger(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``id_column``, the measures and ``failures``, a bit for every rule of ``RULES`` that the text fails.

    A null text counts as empty: it has no words, which fails ``too_few_words``.
    Words are runs without ASCII white space. Repeated rows give repeated results.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            got = column(batch, "id")
            yield output(pa.schema([pa.field("id", got.type), *((m, pa.int64()) for m in MEASURES)]), got, *_measure(batch))

    measured = docs.select(F.col(id_column).alias("id"), "text").mapInArrow(measure, result_type(docs, id_column, ", ".join(f"{m} long" for m in MEASURES)))
    bits = [F.when(F.expr(failure), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")) for i, failure in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures).withColumnRenamed("id", id_column)


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def passes(policy: str, failures: Column | None = None) -> Column:
    """True where a ledger row fails none of the policy's rules."""
    return (F.col("failures") if failures is None else failures).bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: ``rule, n_failed`` and ``n_gained``, the texts that only this rule rejects.

    Rows are first counted per distinct set of failed rules, so the second step
    reads at most two to the number of rules, whatever the size of the ledger.
    """
    sets = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy])))
    count = lambda hit: F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0))
    return sets.select("failed", "n", rules.alias("r")).groupBy("r.rule").agg(
        count(F.col("failed").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"), count(F.col("failed") == F.col("r.bit")).alias("n_gained")
    )
