"""How two tokenizers cut the same texts: their tokens side by side, and which of them meet across a corpus.

Texts that are exactly equal are gathered by a shuffle on the whole text, cut and
aligned once, and counted as often as they occur. A text is cut before white space that
follows another character, where no token of either vocabulary reaches across, so each
distinct stretch is aligned once for all texts of a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import SPACE, as_text, flat, output, steps
from eventlens.llm.components import saved
from eventlens.llm.sequences import byte_encoding

#: Bytes of text that a task aligns at once; it takes about 20 bytes of memory for each.
_STEP = 12 << 20
#: Pairs of ids whose counts are sent to every task. Rarer ones are joined.
FREQUENT = 1 << 20
_MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def _starts(lengths: np.ndarray) -> np.ndarray:
    """Where each run of the given lengths starts, and where the last one ends."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places in all runs, one run after the other."""
    at = _starts(lengths)
    return np.repeat(starts - at[:-1], lengths) + np.arange(at[-1])


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (A) and of a SentencePiece model with byte fallback (B)."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        self.a, self.b = byte_encoding(ranks), sentencepiece.SentencePieceProcessor(model_proto=model)
        size_a, size_b = self.a.n_vocab, self.b.get_piece_size()
        self.space = [self.b.piece_to_id("▁")]
        tokens_a = self.a.token_byte_values()
        self.length_a = np.zeros(size_a, np.int64)
        self.length_a[[self.a.encode_single_token(t) for t in tokens_a]] = [len(t) for t in tokens_a]
        pieces = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(self.b.id_to_piece(list(range(size_b))))]
        self.bytes_b, self.length_b = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces], np.int64)
        self.at_b, self.size_b = _starts(self.length_b), size_b
        white = [c for c in b" \n" if not any(c in p.lstrip() for p in pieces)]
        self.cut_before = np.zeros(256, bool)
        self.cut_before[white] = True
        width = len(str(max(size_a, size_b)))
        #: Each id in decimal, as one row of characters with zeros after them.
        self.digits = np.arange(max(size_a, size_b)).astype(f"S{width}").view(np.uint8).reshape(-1, width)

    def _stretches(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The stretches of all texts, and the number of the first one of each text."""
        data, offsets = flat(texts)
        cut = self.cut_before[data]
        cut[1:] &= ~SPACE[data[:-1]] & ~((data[:-1] >= 0x1C) & (data[:-1] <= 0x1F))
        for far, wide in ((2, (0xC2,)), (3, (0xE1, 0xE2, 0xE3))):  # such bytes begin white space outside ASCII, among others
            cut[far:] &= ~np.isin(data[:-far], wide)
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        ends = np.append(np.flatnonzero(cut), len(data)).astype(np.int64)
        parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
        return parts.dictionary_encode(), np.searchsorted(ends, offsets)

    def align(self, texts: pa.Array) -> dict[str, np.ndarray | list]:
        """Measures of each text, the hash of its groups, and its distinct linked pairs with their numbers.

        Texts start with a space. Where B does not give back the text, all are empty.
        """
        parts, first = self._stretches(texts)
        words, code = parts.dictionary, parts.indices.to_numpy()
        listed = words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        ids_a = [self.a.encode_ordinary(w) for w in listed]
        # B puts a space before what it gets: it stands for the one there, or is dropped again.
        ids_b = self.b.encode([w.removeprefix(" ") for w in listed], num_threads=1)
        ids_b = [self.space if w == " " else ids if w[0] == " " else ids[1:] for w, ids in zip(listed, ids_b, strict=True)]
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((ids_a, n_a), (ids_b, n_b)))
        del ids_a, ids_b, listed
        good = self._same(words, b, n_b)
        a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
        n_a, n_b = n_a * good, n_b * good

        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        size = np.where(good, pc.binary_length(words).to_numpy(), 0)
        stops, upto = np.zeros(int(size.sum()) + 1, np.int8), _starts(size)
        stops[end_a] += 1
        stops[end_b] += 1
        shared = np.cumsum(stops == 2)  # groups that end at or before each byte
        n_groups = shared[upto[1:]] - shared[upto[:-1]]
        over = np.repeat(np.arange(len(b)), self.length_b[b])  # B's token at each byte
        low, high = over[end_a - self.length_a[a]], over[end_a - 1]
        n_over = high - low + 1
        pairs = np.repeat(a, n_over) * self.size_b + b[_runs(low, n_over)]
        links = np.diff(_starts(n_over)[_starts(n_a)])
        groups = self._written(a, b, end_a, end_b, stops, shared, n_a + n_b)

        bad = np.add.reduceat(np.append(~good[code], False), first[:-1]) > 0 if len(texts) else np.zeros(0, bool)
        found: dict[str, np.ndarray | list] = {}
        for name, each in zip(_MEASURES, (n_a, n_b, n_groups, links), strict=True):
            found[name] = np.where(bad, 0, np.diff(_starts(each[code])[first]))
        spans = list(zip(first[:-1].tolist(), first[1:].tolist(), bad.tolist(), strict=True))
        found["groups_sha256"] = ["" if no else hashlib.sha256(b"".join(groups[code[s:e]].tolist())[:-1]).hexdigest() for s, e, no in spans]
        found["pairs"] = self._distinct(pairs, _starts(links), links, code, first, bad)
        return found

    def _same(self, words: pa.Array, b: np.ndarray, n_b: np.ndarray) -> np.ndarray:
        """Whether B's tokens of each stretch are its bytes."""
        size, length, data = pc.binary_length(words).to_numpy(), self.length_b[b], flat(words)[0]
        good = np.diff(_starts(length)[_starts(n_b)]) == size
        if good.all() and np.array_equal(self.bytes_b[_runs(self.at_b[b], length)], data):
            return good
        at, of = _starts(size), _starts(n_b)
        for i in np.flatnonzero(good):
            ids = b[of[i] : of[i + 1]]
            good[i] = np.array_equal(self.bytes_b[_runs(self.at_b[ids], self.length_b[ids])], data[at[i] : at[i + 1]])
        return good

    def _written(self, a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray, stops: np.ndarray, shared: np.ndarray, each: np.ndarray) -> np.ndarray:
        """For each stretch its groups in writing, every one followed by a semicolon."""
        last_a, last_b = stops[end_a] == 2, stops[end_b] == 2
        ends = [_starts(np.diff(np.flatnonzero(last), prepend=-1)) for last in (last_a, last_b)]  # tokens up to each group
        to_a = np.arange(len(a)) + ends[1][shared[end_a - 1]]
        to_b = np.arange(len(b)) + ends[0][shared[end_b - 1] + 1]
        signs = np.empty((len(a) + len(b), self.digits.shape[1] + 1), np.uint8)
        signs[to_a, :-1], signs[to_b, :-1] = self.digits[a], self.digits[b]
        signs[to_a, -1], signs[to_b, -1] = np.where(last_a, ord("|"), ord(",")), np.where(last_b, ord(";"), ord(","))
        seen = signs != 0
        at = _starts(seen.sum(axis=1))[_starts(each)]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(each), [None, pa.py_buffer(at), pa.py_buffer(signs[seen])]).to_numpy(zero_copy_only=False)

    def _distinct(self, pairs: np.ndarray, at: np.ndarray, links: np.ndarray, code: np.ndarray, first: np.ndarray, bad: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs of all texts, how often each is linked in its text, and where each text's begin."""
        found, times, number = [], [], np.zeros(len(bad), np.int64)
        most = np.int64(self.a.n_vocab) * self.size_b
        for lo in range(0, len(bad), 512):
            texts = np.arange(lo, min(lo + 512, len(bad)))
            units = code[first[lo] : first[texts[-1] + 1]]
            owner = np.repeat(np.where(bad[texts], -1, texts - lo), np.diff(first[lo : texts[-1] + 2]))
            units, owner = units[owner >= 0], owner[owner >= 0]
            keys = pairs[_runs(at[units], links[units])] + np.repeat(owner * most, links[units])
            keys.sort()
            new = np.flatnonzero(np.diff(keys, prepend=-1))
            times.append(np.diff(new, append=len(keys)))
            found.append(keys[new] % most)
            number[texts] = np.bincount(keys[new] // most, minlength=len(texts))
        return np.concatenate([*found, np.zeros(0, np.int64)]), np.concatenate([*times, np.zeros(0, np.int64)]), _starts(number)


@lru_cache(maxsize=1)
def _aligner(ranks: bytes, model: bytes) -> Aligner:
    return Aligner(ranks, model)


def _aligned(texts: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Distinct texts (``key, text, copies``) with their measures and pairs instead of the text."""
    columns = "key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.binary(), *[pa.int64()] * 5, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        schema = pa.schema(list(zip([c.split()[0] for c in columns.split(", ")], types, strict=True)))
        aligner = _aligner(ranks, model)
        for batch in steps(batches, size=_STEP):
            text = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), as_text(batch["text"]), pa.scalar(" ", pa.large_string()))
            found = aligner.align(text)
            pairs, times, at = found.pop("pairs")
            lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x, t)) for x, t in ((pairs, pa.int64()), (times, pa.int32()))]
            yield output(schema, batch["key"], batch["copies"], *found.values(), *lists)

    return texts.mapInArrow(run, columns)


def _counted(links: DataFrame, size_b: int) -> DataFrame:
    """``pair, count, best``: in how many documents each pair is linked, and whether no pair of the same A id is in more."""
    counts = saved(links.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("count")), "pair_counts")
    a = (F.col("pair") / size_b).cast("long").alias("a")
    highest = counts.groupBy(a).agg(F.max("count").alias("highest"))  # as many rows as A has ids at most
    found = counts.withColumn("a", a).join(F.broadcast(highest), "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    return saved(found, "pair_counts")


def _frequent(counts: DataFrame, most: int) -> tuple[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The lowest power of two that no more than ``most`` pairs reach, and those pairs in order with their counts."""
    levels = counts.groupBy(F.floor(F.log2("count")).alias("level")).count().orderBy(F.desc("level")).collect()
    floor, held = 63, 0
    for level, n in levels:
        held += n
        if held > most:
            break
        floor = level
    table = counts.where(F.floor(F.log2("count")) >= floor).toArrow().sort_by("pair")
    return floor, tuple(table[c].combine_chunks().to_numpy(zero_copy_only=False) for c in ("pair", "count", "best"))


def _looked_up(links: DataFrame, frequent: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """Sums over each text's links to frequent pairs; the other pairs stay listed."""
    sent = links.sparkSession.sparkContext.broadcast(frequent)
    columns = "key binary, n_best long, count_sum long, pairs array<long>, times array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = sent.value
        for batch in batches:
            pairs, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
            at = _starts(pc.list_value_length(batch["pairs"]).to_numpy())
            place = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            hit = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = [np.diff(_starts(np.where(hit, x[place], 0) * times if len(known) else 0 * times)[at]) for x in (best, count)]
            left = pa.array(_starts(~hit)[at], pa.int32())
            lists = [pa.ListArray.from_arrays(left, pa.array(x[~hit])) for x in (pairs, times)]
            yield pa.RecordBatch.from_arrays([batch["key"], *map(pa.array, sums), *lists], names=["key", "n_best", "count_sum", "pairs", "times"])

    return links.select("key", "pairs", "times").mapInArrow(run, columns)


def align_tokenizers(docs: DataFrame, ranks: bytes, model: bytes, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """How tokenizers A (``ranks``) and B (``model``) cut each text, and how usual their links are in the corpus.

    Both cut the text with a space before it. ``n_a`` and ``n_b`` count its tokens and
    ``n_groups`` the runs between places where tokens of both end. ``n_links`` counts the
    pairs of an A and a B token that share bytes. A pair of ids counts once for every
    document that holds it linked: ``count_sum`` adds these counts up over the text's links,
    and ``n_best`` is the number of links whose pair has the highest count of its A id, ties
    included. ``groups_sha256`` is the hash of the groups, written ``a1,a2|b1;a3|b2``.

    Texts that are null, empty or not given back exactly by B have zeros and no hash.
    Repeated rows are documents of their own. Other columns are ignored.

    Copies of a text meet in a partial count before the shuffle. Pairs in many documents,
    ``FREQUENT`` at most, are looked up in each task; the rest are joined.
    """
    size_b = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    body, key = F.col(f"`{text}`"), F.unhex(F.sha2(F.col("text"), 256))
    distinct = docs.where(F.octet_length(body) > 0).groupBy(body.alias("text")).agg(F.count("*").alias("copies"))
    links = saved(_aligned(distinct.select(key.alias("key"), "text", "copies"), ranks, model), "aligned_texts")
    counts = _counted(links, size_b)
    floor, frequent = _frequent(counts, FREQUENT)
    sums = saved(_looked_up(links, frequent), "link_counts")
    rare = sums.select("key", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("key", "link.*")
    rare = rare.join(counts.where(F.floor(F.log2("count")) < floor), rare["pairs"] == counts["pair"])
    rare = rare.groupBy("key").agg(F.sum(F.col("best").cast("long") * F.col("times")).alias("rare_best"), F.sum(F.col("count") * F.col("times")).alias("rare_sum"))
    total = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    measured = links.drop("pairs", "times").join(sums.select("key", "n_best", "count_sum"), "key").join(rare, "key", "left")
    measured = measured.select("key", *_MEASURES, total("n_best", "rare_best"), total("count_sum", "rare_sum"), "groups_sha256")
    # Documents without text get keys of their own, so that they are spread and match nothing.
    own = F.unhex(F.sha2(F.when(F.octet_length(body) > 0, body).otherwise(F.concat(F.lit("\0"), F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit("")))), 256))
    found = docs.select(F.col(f"`{id_column}`").alias("id"), own.alias("key")).join(measured, "key", "left")
    zeros = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (*_MEASURES, "n_best", "count_sum")]
    return found.select(F.col("id").alias(id_column), *zeros, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
