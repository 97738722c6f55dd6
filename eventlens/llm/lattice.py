"""Language-model scores of texts from the lattice of their subword segmentations.

A word's probability is the sum over all ways to spell it with pieces of an existing
vocabulary, each way weighing the product of its pieces' probabilities; a forward
recursion in log space gives the sum. Piece probabilities start from the order of
the vocabulary's own scores and are fitted to the words of the whole corpus. A known
word has one more way, itself as a whole, which weighs as much as it is used.

Words never share a piece, so each distinct word is scored once. The counts and
scores then return to the texts by block: a block of texts asks once for each of
its distinct words, however often they occur in it.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import LOWER, as_text, column, flat, result_type, running, span_hash, steps, word_spans
from eventlens.llm.components import saved
from eventlens.llm.subwords import Vocabulary

_LN10 = math.log(10)
#: Uses taken off each known word's count; they are left to words as the lattice spells them.
DISCOUNT = 0.75
#: Bytes of the longest words that are spelled together, one position of all of them at a time.
LONG = 256


@dataclass(frozen=True)
class Pieces:
    """Hashes of the pieces in order, their log probabilities, and the longest piece.

    ``likely`` tells from a hash's first 20 bits that no piece has it, before the search.
    """

    hashes: np.ndarray
    logs: np.ndarray
    longest: int
    likely: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and which pieces they are."""
        hit = np.flatnonzero(self.likely[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[hit]), len(self.hashes) - 1)
        true = self.hashes[at] == hashes[hit]
        return hit[true], at[true]


def _vocabulary_pieces(model: bytes) -> Pieces:
    """Each piece's first weight falls with its place in the order of scores; single bytes come last."""
    ranked = {piece.encode(): rank for piece, (rank, _) in Vocabulary(model).pieces.items()}
    for byte in range(256):
        ranked.setdefault(bytes([byte]), len(ranked))
    words = sorted(ranked, key=ranked.get)
    data, offsets = np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)])
    hashes = span_hash(running(data), offsets[:-1], offsets[1:])
    weights = 1 / (np.arange(len(words)) + 10.0)
    order = np.argsort(hashes)
    likely = np.zeros(1 << 20, bool)
    likely[hashes >> np.uint64(44)] = True
    return Pieces(hashes[order], np.log(weights / weights.sum())[order], max(map(len, words)), likely)


def _edges(total: np.ndarray, pieces: Pieces, start: int, stop: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Where the pieces that end after ``start`` up to ``stop`` begin, which they are, and the first of each end."""
    found = []
    for size in range(1, min(stop, pieces.longest) + 1):
        ends = np.arange(max(start + 1, size), stop + 1)
        hit, at = pieces.find(span_hash(total, ends - size, ends))
        found.append((ends[hit], ends[hit] - size, at))
    ends, begins, at = map(np.concatenate, zip(*found, strict=True))
    order = np.argsort(ends, kind="stable")
    return begins[order], at[order], np.searchsorted(ends[order], np.arange(start + 1, stop + 2)).tolist()


def _forward_long(word: np.ndarray, pieces: Pieces, used: np.ndarray | None, stretch: int = 1 << 16) -> float:
    """The same for one long word: the pieces of a whole stretch are found at once, then summed end by end.

    Expected uses are added to ``used``, if given: each node hands the share of
    segmentations that pass it down to the nodes before it.
    """
    total, n = running(np.concatenate([np.array([32], np.uint8), word])), len(word) + 1
    forward = array("d", bytes(8 * (n + 1)))
    for start in range(0, n, stretch):
        begins, at, first = _edges(total, pieces, start, min(n, start + stretch))
        begins, logs = begins.tolist(), pieces.logs[at].tolist()
        for end, (a, b) in enumerate(pairwise(first), start + 1):
            ways = [forward[begin] + log for begin, log in zip(begins[a:b], logs[a:b], strict=True)]
            top = max(ways)
            forward[end] = top + math.log(sum(math.exp(way - top) for way in ways))
    if used is not None:
        passing = array("d", bytes(8 * (n + 1)))
        passing[n], sums = 1.0, np.frombuffer(forward)
        for start in reversed(range(0, n, stretch)):
            begins, at, first = _edges(total, pieces, start, min(n, start + stretch))
            ends = np.repeat(np.arange(start + 1, start + len(first)), np.diff(first))
            shares, sources = np.exp(sums[begins] + pieces.logs[at] - sums[ends]).tolist(), begins.tolist()
            for end in range(start + len(first) - 1, start, -1):
                for edge in range(first[end - start - 1], first[end - start]):
                    shares[edge] *= passing[end]
                    passing[sources[edge]] += shares[edge]
            used += np.bincount(at, shares, minlength=len(used))
    return forward[n]


def _forward(words: pa.Array, pieces: Pieces, fit: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability of each word; with ``fit``, also each piece's expected number of uses."""
    lengths = np.diff(flat(words)[1])
    if lengths.max(initial=0) > LONG:
        short, logs, (data, offsets) = np.flatnonzero(lengths <= LONG), np.empty(len(lengths)), flat(words)
        logs[short], used = _forward(words.take(pa.array(short)), pieces, fit)
        for i in np.flatnonzero(lengths > LONG):
            logs[i] = _forward_long(data[offsets[i] : offsets[i + 1]], pieces, used if fit else None)
        return logs, used
    order = np.argsort(-lengths, kind="stable")
    sizes = lengths[order] + 1  # each word follows a space
    taken = words.take(pa.array(order))
    data, offsets = flat(taken)
    starts = offsets[:-1] + np.arange(len(order))
    text = np.full(len(data) + len(order), 32, np.uint8)
    inside = np.ones(len(text), bool)
    inside[starts] = False
    text[inside] = data
    total = running(text)
    nodes = starts + np.arange(len(order))  # a word of n bytes has n + 1 nodes
    forward = np.full(len(text) + len(order), -np.inf)
    forward[nodes] = 0
    longest = int(sizes.max(initial=0))
    alive = np.searchsorted(-sizes, -np.arange(longest + 1), "right")  # words with at least so many bytes
    edges = []
    for end in range(1, longest + 1):
        n = alive[end]
        into = np.full(n, -np.inf)
        for size in range(1, min(end, pieces.longest) + 1):
            hit, at = pieces.find(span_hash(total, starts[:n] + end - size, starts[:n] + end))
            if len(hit):
                source = nodes[hit] + end - size
                into[hit] = np.logaddexp(into[hit], forward[source] + pieces.logs[at])
                if fit:
                    edges.append((hit, source, source + size, at))
        forward[nodes[:n] + end] = into
    logs = forward[nodes + sizes]
    used = np.zeros(len(pieces.hashes))
    if fit:
        backward = np.full(len(forward), -np.inf)
        backward[nodes + sizes] = 0
        for hit, source, target, at in reversed(edges):
            through = backward[target] + pieces.logs[at]
            used += np.bincount(at, np.exp(forward[source] + through - logs[hit]), minlength=len(used))
            backward[source] = np.logaddexp(backward[source], through)
    out = np.empty(len(order))
    out[order] = logs
    return out, used


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of a few megabytes of text at a time, with their uses in training texts."""
    for batch in steps(batches, size=8 << 20):
        data, offsets = flat(as_text(column(batch, "text")))
        data = LOWER[data]
        starts, ends, texts = word_spans(data, offsets)
        _, first, own = np.unique(span_hash(running(data), starts, ends), return_index=True, return_inverse=True)
        training = column(batch, "training").to_numpy(zero_copy_only=False).astype(float)
        n = np.bincount(own, training[texts], minlength=len(first)).astype(np.int64)
        whole = data.tobytes()
        words = [whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(n)], ["word", "n"])


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for part in steps([batch.slice(at, 40_000) for at in range(0, batch.num_rows, 40_000)], "word", 1 << 19):
            yield as_text(column(part, "word")), column(part, "n").to_numpy()


def fit_pieces(words: DataFrame, model: bytes, rounds: int = 2) -> Pieces:
    """Fit piece probabilities to all training words (``word, n``) by expectation maximisation.

    Each distinct word counts once, since spelling matters for words that are rare or
    new. Only one sum per piece reaches the driver.
    """
    pieces = _vocabulary_pieces(model)
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(pieces)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            used = np.zeros(len(shared.value.hashes))
            for own, _ in _batches(batches):
                used += _forward(own, shared.value, fit=True)[1]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(used))), pa.array(used)], ["piece", "used"])

        used = np.full(len(pieces.hashes), 0.5)
        for piece, n in words.where("n > 0").mapInArrow(expect, "piece long, used double").groupBy("piece").agg(F.sum("used")).collect():
            used[piece] += n
        pieces = replace(pieces, logs=np.log(used / used.sum()))
    return pieces


def score_texts(docs: DataFrame, training: Column, model: bytes, id_column: str = "doc_id", block_bytes: int = 32 << 20) -> DataFrame:
    """``id_column, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    ``training`` says which rows the model learns from. Tokens are words, runs without
    ASCII white space with A-Z in lower case, and one end; null texts have the end
    alone. ``score`` is the log10 probability of the text under the subword lattice,
    ``base_score`` that under single words with one added to each count. Without
    training rows the vocabulary's own order gives the weights.
    """
    rows = docs.select(F.col(id_column).alias("id"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    words = saved(rows.select("text", "training").mapInArrow(_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    texts, size = rows.agg(F.coalesce(F.sum(F.col("training").cast("long")), F.lit(0)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    uses, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    tokens, kinds = uses + texts, distinct + (texts > 0)
    shared = docs.sparkSession.sparkContext.broadcast(fit_pieces(words, model))

    spelled = min(1.0, DISCOUNT * max(kinds, 1) / max(tokens, 1))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, n in _batches(batches):
            data, offsets = flat(own)
            with np.errstate(divide="ignore"):
                log = np.logaddexp(np.log(np.maximum(n - DISCOUNT, 0) / max(tokens, 1)), math.log(spelled) + _forward(own, shared.value)[0])
            yield pa.RecordBatch.from_arrays([pa.array(span_hash(running(data), offsets[:-1], offsets[1:]).view(np.int64)), pa.array(n), pa.array(log)], ["hash", "n", "log"])

    blocks = max(1, math.ceil(size / block_bytes))
    dealt = rows.select("id", "text", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks)).alias("block")).repartition(blocks, "block")

    def ask(block: pa.Table) -> pa.Table:
        found = np.zeros(0, np.uint64)
        for batch in steps(block.to_batches()):
            data, offsets = flat(as_text(column(batch, "text")))
            data = LOWER[data]
            starts, ends, _ = word_spans(data, offsets)
            found = np.union1d(found, span_hash(running(data), starts, ends))
        return pa.table({"block": pa.repeat(block["block"][0], len(found)), "hash": found.view(np.int64)})

    answers = dealt.groupBy("block").applyInArrow(ask, "block long, hash long").join(words.mapInArrow(weigh, "hash long, n long, log double"), "hash")
    end, end_log = math.log10((texts + 1) / (tokens + kinds + 1)), math.log(max(texts, 1) / max(tokens, 1))

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("hash")
        hashes, n, log = (known[c].to_numpy() for c in ("hash", "n", "log"))
        base, out = np.log10((n + 1) / (tokens + kinds + 1)), []
        for batch in steps(block.to_batches()):
            data, offsets = flat(as_text(column(batch, "text")))
            data = LOWER[data]
            starts, ends, of = word_spans(data, offsets)
            at, many = np.searchsorted(hashes, span_hash(running(data), starts, ends).view(np.int64)), batch.num_rows
            total = lambda values: np.bincount(of, values, minlength=many)
            out.append(pa.table({
                "id": column(batch, "id"), "n_tokens": np.bincount(of, minlength=many) + 1, "n_known": total(n[at] > 0).astype(np.int64) + (texts > 0),
                "train_tokens": np.full(many, tokens), "base_score": total(base[at]) + end, "score": (total(log[at]) + end_log) / _LN10,
            }))
        return pa.concat_tables(out)

    scored = dealt.groupBy("block").cogroup(answers.select("block", "hash", "n", "log").groupBy("block")).applyInArrow(score, result_type(docs, id_column, "n_tokens long, n_known long, train_tokens long, base_score double, score double"))
    return scored.withColumnRenamed("id", id_column)
