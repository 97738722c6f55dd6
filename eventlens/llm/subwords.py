"""Subword encoding with seeded merge dropout, and decoding, over an existing byte-fallback BPE vocabulary.

Words are segmented by an agenda of candidate merges, best first. A keyed hash skips
some of them, anew at every place where a word stands, so one word gets many
segmentations, all of which decode to the same text. A place where the hash skips no
merge of the plain segmentation has that one, which is kept for each word. The agendas
of thousands of other words are rows of one array and advance together, one merge a
step. The vocabulary is read from a SentencePiece model file
and never trained.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import as_text, column, flat, mixed, result_type, steps

SPACE = "▁"
_KEPT = 400_000
#: Longest word, in characters, whose agenda is a row of the shared array, and rows of that array.
_ROW_CHARS, _ROWS = 40, 4096
#: Bytes of text in one step of encoding, which takes about 100 bytes of memory for each.
_STEP = 1 << 20
#: Factors of a merge's place and size, and of the hash that decides on it.
_PLACE, _SIZE, _MIX = 0x9E3779B9, 0x85EBCA6B, 0xC2B2AE3D27D4EB4F


def _skipped(drawn: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the hash skips each merge, given the sum of its word's key and its ``_PLACE`` and ``_SIZE`` terms."""
    drawn = drawn * np.uint64(_MIX)
    return (drawn ^ drawn >> np.uint64(32)) * np.uint64(_MIX) >> np.uint64(32) < np.uint64(dropout * 2**32)


class Joins:
    """Every pair of pieces that joins into a third, as sorted arrays; ``none`` stands for no piece."""

    def __init__(self, pieces: dict[str, tuple[float, int]], none: int) -> None:
        self.none, self.symbols = none, np.full(0x110000, none, np.int64)
        found = []
        for text, (rank, whole) in pieces.items():
            if len(text) == 1:
                self.symbols[ord(text)] = whole
            for cut in range(1, len(text)):
                if (a := pieces.get(text[:cut])) and (b := pieces.get(text[cut:])):
                    found.append((a[1] * (none + 1) + b[1], whole, len(text), rank))
        found.append(((none + 1) ** 2, none, 0, np.inf))
        pairs, wholes, sizes, ranks = zip(*sorted(found), strict=True)
        self.pairs, self.wholes, self.sizes, self.ranks = np.array(pairs), np.array(wholes), np.array(sizes, np.uint64), np.array(ranks, float)
        self.lengths = np.zeros(none + 1, np.uint64)
        self.lengths[self.wholes] = self.sizes

    def join(self, a: np.ndarray, b: np.ndarray, place: np.ndarray, key: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each merge, infinite where there is none or the hash skips it, and the piece it makes."""
        wanted = a * (self.none + 1) + b
        at = np.searchsorted(self.pairs, wanted)
        good = self.pairs[at] == wanted
        if dropout:
            good &= ~_skipped(key + place.astype(np.uint64) * np.uint64(_PLACE) + self.sizes[at] * np.uint64(_SIZE), dropout)
        return np.where(good, self.ranks[at], np.inf), self.wholes[at]

    def merge(self, parts: np.ndarray, key: np.ndarray, dropout: float, made: list[tuple[np.ndarray, np.ndarray]] | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and their final pieces, as they are done. Each step makes the best merge of every row, the leftmost of equal ones.

        ``made`` gets the rows of each step and the terms of their merges.
        """
        own, place = np.arange(len(parts)), np.tile(np.arange(parts.shape[1]), (len(parts), 1))
        rank, whole = self.join(parts[:, :-1], parts[:, 1:], place[:, :-1], key[:, None], dropout)
        while parts.shape[1] > 1 and len(own):
            on = rank.min(axis=1) < np.inf
            if not on.all():
                yield own[~on], parts[~on]
                own, key, parts, place, rank, whole = (x[on] for x in (own, key, parts, place, rank, whole))
            row, best = np.arange(len(own)), rank.argmin(axis=1)
            parts[row, best] = whole[row, best]
            if made is not None:
                made.append((own, place[row, best].astype(np.uint64) * np.uint64(_PLACE) + self.lengths[whole[row, best]] * np.uint64(_SIZE)))
            left, gone = np.ones(parts.shape, bool), np.ones(rank.shape, bool)
            left[row, best + 1] = gone[row, best] = False
            parts, place = (x[left].reshape(len(own), parts.shape[1] - 1) for x in (parts, place))
            rank, whole = (x[gone].reshape(len(own), rank.shape[1] - 1) for x in (rank, whole))
            for side in (best - 1, best):
                there = (side >= 0) & (side < rank.shape[1])
                r, c = row[there], side[there]
                rank[r, c], whole[r, c] = self.join(parts[r, c], parts[r, c + 1], place[r, c], key[r], dropout)
        yield own, parts


class Vocabulary:
    """Pieces of a SentencePiece BPE model, with spaces in place of its space mark."""

    def __init__(self, model: bytes) -> None:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes, self.pieces, self.text = [0] * 256, {}, []
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.text.append(bytes([int(piece[3:5], 16)]))
            elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
                self.text.append(b"")
            else:
                self.pieces[piece.replace(SPACE, " ")] = (-sp.get_score(i), i)
                self.text.append(piece.replace(SPACE, " ").encode())
        self._joins = Joins(self.pieces, len(self.text))

    def segment(self, unit: str, key: int, dropout: float, made: list[int] | None = None) -> list[int]:
        """Ids of one word; ``key`` chooses which merges are skipped, and ``made`` gets the terms of the others."""
        find, parts, n = self.pieces.get, list(unit), len(unit)
        right, left = list(range(1, n + 1)), list(range(-1, n - 1))
        limit, key = int(dropout * 2**32), key & 0xFFFFFFFF
        agenda = [(found[0], i, i + 1, 2) for i in range(n - 1) if (found := find(unit[i : i + 2]))]
        heapq.heapify(agenda)
        while agenda:
            _, a, b, size = heapq.heappop(agenda)
            if right[a] != b or len(parts[a]) + len(parts[b]) != size or not parts[a]:
                continue  # one side has changed since
            term = a * _PLACE + size * _SIZE
            drawn = (key + term) * _MIX & (2**64 - 1)
            if ((drawn ^ drawn >> 32) * _MIX & (2**64 - 1)) >> 32 < limit:
                continue
            if made is not None:
                made.append(term)
            whole = parts[a] = parts[a] + parts[b]
            parts[b] = ""
            after = right[a] = right[b]
            before = left[a]
            if after < n:
                left[after] = a
                if found := find(whole + parts[after]):
                    heapq.heappush(agenda, (found[0], a, after, size + len(parts[after])))
            if before >= 0 and (found := find(parts[before] + whole)):
                heapq.heappush(agenda, (found[0], before, a, size + len(parts[before])))
        out = []
        for part in parts:
            if part:
                found = find(part)
                out += [found[1]] if found else [self.bytes[b] for b in part.encode()]
        return out

    def segment_all(self, units: list[str], keys: np.ndarray, dropout: float, made: list[bytes] | None = None) -> list[bytes]:
        """What ``segment`` gives for each word, as 32-bit integers. Very long words and those with characters outside the vocabulary go through it.

        ``made`` gets the terms of each word's merges, as 64-bit integers.
        """
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        starts = np.cumsum(sizes) - sizes
        symbols = self._joins.symbols[np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)]
        alone = (sizes > _ROW_CHARS) | (np.maximum.reduceat(symbols, starts) == self._joins.none if units else False)
        out, terms = [b""] * len(units), [b""] * len(units)
        for i in np.flatnonzero(alone).tolist():
            own = []
            out[i] = np.array(self.segment(units[i], int(keys[i]), dropout, own), np.int32).tobytes()
            terms[i] = np.array(own, np.uint64).tobytes()
        order = np.argsort(sizes, kind="stable")
        order = order[~alone[order]]
        for at in range(0, len(order), _ROWS):
            own, merges = order[at : at + _ROWS], None if made is None else []
            place = np.arange(sizes[own[-1]])
            parts = np.where(place < sizes[own, None], symbols[np.minimum(starts[own, None] + place, len(symbols) - 1)], self._joins.none)
            for rows, merged in self._joins.merge(parts, keys[own].astype(np.uint64), dropout, merges):
                ids, firsts = merged.astype(np.int32).tobytes(), range(0, 4 * merged.size, 4 * merged.shape[1])
                for i, first, n in zip(own[rows].tolist(), firsts, (merged != self._joins.none).sum(axis=1).tolist(), strict=True):
                    out[i] = ids[first : first + 4 * n]
            if merges:
                rows, found = map(np.concatenate, zip(*merges, strict=True))
                by_row, ends = found[np.argsort(rows, kind="stable")].tobytes(), 8 * np.cumsum(np.bincount(rows, minlength=len(own)))
                for i, first, end in zip(own.tolist(), [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                    terms[i] = by_row[first:end]
        if made is not None:
            made += terms
        return out

    def segment_places(self, words: list[str], word: np.ndarray, keys: np.ndarray, dropout: float, plain: dict[str, tuple[bytes, bytes]]) -> list[bytes]:
        """What ``segment_all`` gives for ``words[i]`` for every ``i`` of ``word``; ``plain`` keeps the segmentations without dropout and the merges of those."""
        new, made = [u for u in words if u not in plain and len(u) <= _ROW_CHARS], []
        ids = self.segment_all(new, np.zeros(len(new), np.uint64), 0, made)
        plain.update(zip(new, zip(ids, made, strict=True), strict=True))
        ids, terms = zip(*(plain.get(u, (b"", b"")) for u in words), strict=True) if words else ((), ())
        sizes = np.fromiter(map(len, terms), np.int64, len(terms)) // 8
        many = sizes[word]
        place = np.repeat(np.arange(len(word)), many)
        at = np.arange(len(place)) + np.repeat((np.cumsum(sizes) - sizes)[word] - (np.cumsum(many) - many), many)
        again = np.fromiter((not own for own in ids), bool, len(ids))[word]  # too long to be kept
        again[place[_skipped(keys[place] + np.frombuffer(b"".join(terms), np.uint64)[at], dropout)]] = True
        del place, at, many  # the largest arrays, not needed while words are segmented
        out, again = [ids[i] for i in word.tolist()], np.flatnonzero(again)
        for i, own in zip(again.tolist(), self.segment_all([words[i] for i in word[again].tolist()], keys[again], dropout), strict=True):
            out[i] = own
        return out

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The exact texts, without the space put before each."""
        sizes, blob = np.array([len(t) for t in self.text]), np.frombuffer(b"".join(self.text), np.uint8)
        values = ids.flatten().to_numpy()
        own, ends = sizes[values], np.cumsum(sizes[values])
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(sizes) - sizes)[values] - (ends - own), own)
        data, breaks = blob[at], np.concatenate([[0], ends])[np.cumsum([0, *pc.list_value_length(ids).to_numpy(zero_copy_only=False)])]
        kept = np.ones(len(data), bool)
        kept[breaks[:-1]] = False
        return pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(breaks - np.arange(len(breaks))), pa.py_buffer(data[kept]))


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> Vocabulary:
    """One vocabulary for all tasks of a Python process."""
    return Vocabulary(model)


@lru_cache(maxsize=1)
def _plain(model: bytes) -> dict[str, tuple[bytes, bytes]]:
    """Segmentations without dropout that this Python process has made, and their merges."""
    return {}


def _words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of the texts, the number of the word at every place, and where each text's places begin.

    Each text gets a space before it. A word is a run of spaces and what follows it up to the next space or newline; a newline is one too.
    """
    data, offsets = flat(pc.binary_join_element_wise(pa.scalar("", pa.large_string()), as_text(texts), pa.scalar(" ", pa.large_string())))
    space, line = data == 32, data == 10
    starts = space | line
    starts[1:] &= ~space[:-1] | line[1:]
    starts[1:] |= line[:-1]
    starts[offsets[:-1]] = True
    ends = np.append(np.flatnonzero(starts), len(data))
    coded = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data)).dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), np.searchsorted(ends, offsets)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_subwords(docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0, id_column: str = "doc_id") -> DataFrame:
    """``id_column, ids`` (array of int) for every row; null and empty texts give the ids of a lone space.

    Every candidate merge is skipped with chance ``dropout``, decided by a hash of
    ``seed``, the text's id, the word's place there and the merge's place in the word.
    Equal words so get segmentations of their own, and results repeat exactly with the
    same seed. ``decode_subwords`` gives the text back unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, plain = _vocabulary(shared.value), _plain(shared.value)
        for batch in steps(batches, size=_STEP):
            if len(plain) >= _KEPT:
                plain.clear()
            words, word, ends = _words(column(batch, "text"))
            own = np.repeat(column(batch, "key").to_numpy().view(np.uint64), np.diff(ends))
            place = np.arange(ends[-1]) - np.repeat(ends[:-1], np.diff(ends))
            keys = mixed(own ^ place.astype(np.uint64)) >> np.uint64(32)
            found = vocabulary.segment_places(words, word, keys, dropout, plain)
            breaks = np.cumsum([0, *map(len, found)])[ends] // 4
            yield pa.RecordBatch.from_arrays([column(batch, "id"), pa.ListArray.from_arrays(pa.array(breaks, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))], ["id", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(F.lit(seed), id_column).alias("key"), "text")
    return rows.mapInArrow(encode, result_type(docs, id_column, "ids array<int>")).withColumnRenamed("id", id_column)


def decode_subwords(encoded: DataFrame, model: bytes, id_column: str = "doc_id") -> DataFrame:
    """``id_column, ids, text``: the text that was encoded."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([column(part, "id"), column(part, "ids"), vocabulary.decode(column(part, "ids")).cast(pa.string())], ["id", "ids", "text"])

    return encoded.select(F.col(id_column).alias("id"), "ids").mapInArrow(decode, result_type(encoded, id_column, "ids array<int>, text string")).withColumnRenamed("id", id_column)
