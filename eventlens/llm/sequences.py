"""Packing of training examples into sequences under several limits at once.

Vector bin packing: a sequence has room for so many tokens, so many segments and so
many tokens that bear loss. The next example to enter it is the one whose needs have
the largest dot product with the room that is left, each measured as a share of its
limit, so that what a sequence still has plenty of is used first. Each task packs the
rows of its own partition, in one pass and without a shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import output, result_type, steps

#: How the byte-level vocabularies part a text before they merge bytes.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Examples that a task holds to choose from; of each it keeps less than a full sequence.
WINDOW = 2048
_TASK = 1 << 32


@lru_cache(maxsize=2)
def byte_encoding(ranks: bytes, specials: tuple[tuple[str, int], ...] = ()) -> tiktoken.Encoding:
    """The vocabulary of a file of base64 tokens and their ranks."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_PATTERN, mergeable_ranks=merges, special_tokens=dict(specials))


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 64
    loss: int = 1024


@dataclass
class Example:
    """An example, or what is left of it: its next token is number ``start``; the first ``prompt`` ones bear no loss."""

    id: object
    ids: np.ndarray
    prompt: int = 0
    start: int = 0

    def needs(self) -> tuple[int, int]:
        """Tokens and loss-bearing tokens that are left."""
        return len(self.ids) - self.start, len(self.ids) - max(self.start, self.prompt)

    def longest(self, tokens: int, loss: int) -> int:
        """Most tokens that can be cut off now within the two limits."""
        return min(tokens, len(self.ids) - self.start, max(0, self.prompt - self.start) + loss)


@dataclass
class Packer:
    """Fills sequences; ``pieces`` holds (example, start, length, sequence, offset) of what is placed."""

    limits: Limits
    cut: bool
    sequence: int = 0
    waiting: list[Example] = field(default_factory=list)
    pieces: list[tuple[Example, int, int, int, int]] = field(default_factory=list)

    def add(self, example: Example) -> None:
        """Take an example; one too large for a sequence gives off full ones until the rest fits."""
        limits = self.limits
        while (need := example.needs())[0] > limits.tokens or need[1] > limits.loss:
            self._close([(example, example.start, n := example.longest(limits.tokens, limits.loss))])
            example.start += n
        self.waiting.append(example)

    def fill(self, until: int = 0) -> None:
        """Build sequences from the waiting examples while those have more than ``until`` tokens."""
        limits, items = self.limits, self.waiting
        tokens, loss = (np.array(x, np.int64) for x in zip(*(e.needs() for e in items), strict=True)) if items else (np.zeros(0, np.int64),) * 2
        there, left = np.ones(len(items), bool), int(tokens.sum())
        while left > until:
            room, places, bearing, held = limits.tokens, limits.segments, limits.loss, []
            while room and places and left:
                match = tokens * (room / limits.tokens**2) + loss * (bearing / limits.loss**2) + places / limits.segments**2
                fits = there & (tokens <= room) & (loss <= bearing)
                best = int(np.where(fits, match, -1.0).argmax())
                if not fits[best]:
                    best = int(np.where(there, match, -1.0).argmax())
                    if not self.cut or not items[best].longest(room, bearing):
                        break
                example = items[best]
                n, before = example.longest(room, bearing), loss[best]
                held.append((example, example.start, n))
                example.start += n
                tokens[best], loss[best] = example.needs()
                there[best] = tokens[best] > 0
                room, places, bearing, left = room - n, places - 1, bearing - int(before - loss[best]), left - n
            self._close(held)
        self.waiting = [e for e, t in zip(items, there, strict=True) if t]

    def _close(self, held: list[tuple[Example, int, int]]) -> None:
        """Place the pieces of one sequence. If texts may be cut, one that isn't full becomes several whose lengths are powers of two."""
        left, used = sum(n for *_, n in held), 0
        size = left if left == self.limits.tokens or not self.cut else 1 << left.bit_length() - 1
        for example, start, n in held:
            while n:
                part = min(n, size - used)
                self.pieces.append((example, start, part, self.sequence, used))
                start, n, used, left = start + part, n - part, used + part, left - part
                if used == size:
                    self.sequence, used = self.sequence + 1, 0
                    size = 1 << left.bit_length() - 1 if left else 0


def pack_examples(
    docs: DataFrame,
    ranks: bytes,
    limits: Limits = Limits(),
    cut: bool = True,
    end_id: int = 0,
    specials: tuple[tuple[str, int], ...] = (("<|endoftext|>", 50256),),
    text: str = "text",
    prompt: str | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """``id_column, start, length, ids, n_loss, doc_tokens, sequence_id, offset``: every piece of every example.

    An example is the tokens of its ``prompt``, which bear no loss, those of its ``text``
    and ``end_id``. ``ids`` holds a piece's ids as little-endian 32-bit numbers and
    ``n_loss`` how many of them bear loss. ``specials`` are read as single tokens where
    they stand in a text. With ``cut``, a text goes on in the next sequence where one is
    full, and sequences that stay short have a power of two as their length, so none needs
    padding. Without it, only examples beyond a limit of their own are cut.

    Null texts count as empty, and an empty example is its ``end_id`` alone. Repeated rows
    are packed each on its own. Other columns are ignored. Sequences hold texts of one
    partition; a table sorted by source should be dealt out anew before.
    """
    columns = [F.col(f"`{id_column}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")]
    columns.append(F.coalesce(F.col(f"`{prompt}`"), F.lit("")).alias("prompt") if prompt else F.lit("").alias("prompt"))
    schema = result_type(docs, id_column, "start long, length long, ids binary, n_loss long, doc_tokens long, sequence_id long, offset long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer = byte_encoding(ranks, specials), Packer(limits, cut, TaskContext.get().partitionId() * _TASK)
        arrow, end = None, np.array([end_id], np.uint32)

        def placed() -> pa.RecordBatch:
            rows, packer.pieces = packer.pieces, []
            ids = [e.ids[s : s + n].tobytes() for e, s, n, *_ in rows]
            loss = [s + n - min(max(s, e.prompt), s + n) for e, s, n, *_ in rows]
            _, start, length, sequence, offset = zip(*rows, strict=True)
            return output(arrow, pa.array([e.id for e, *_ in rows], arrow[0].type), start, length, ids, loss, [len(e.ids) for e, *_ in rows], sequence, offset)

        for batch in steps(batches):
            arrow = arrow or pa.schema([("id", batch["id"].type), *((f.name, pa.binary() if f.name == "ids" else pa.int64()) for f in schema.fields[1:])])
            for key, body, head in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), batch["prompt"].to_pylist(), strict=True):
                parts = [encoding.encode_to_numpy(part, allowed_special="all") if part else end[:0] for part in (head, body)]
                packer.add(Example(key, np.concatenate([*parts, end]), len(parts[0])))
                if len(packer.waiting) >= WINDOW:
                    packer.fill(8 * limits.tokens)
            if packer.pieces:
                yield placed()
        packer.fill()
        if packer.pieces:
            yield placed()

    return docs.select(*columns).mapInArrow(run, schema).withColumnRenamed("id", id_column)
