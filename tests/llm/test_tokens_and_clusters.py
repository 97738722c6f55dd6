"""Clusters, token packing and tokenizer alignment, each beside a plain version of what it computes."""

import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import eventlens.llm.alignment as alignment
from eventlens.llm import jobs
from eventlens.llm.alignment import align_tokenizers
from eventlens.llm.centroids import cluster_vectors
from eventlens.llm.sequences import Limits, pack_examples


@pytest.fixture(scope="session")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


# ---------------------------------------------------------------- clusters


def plain_clusters(rows, k, rounds, scale=1024):
    """Every distance of every round, in integers."""
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), [math.floor(scale * x) for x in r[1]]))
    x = np.array([[math.floor(scale * v) for v in r[1]] for r in rows], np.int64)
    at = x[:k].copy()
    for turn in range(rounds + 1):
        far = np.stack([((x - c) ** 2).sum(axis=1) for c in at], axis=1)
        nearest = far.argmin(axis=1)
        if turn < rounds:
            for c in set(nearest.tolist()):
                at[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    distance = far.min(axis=1)
    sha = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in at]
    return sorted((r[0], int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()), sha[c]) for r, c, d in zip(rows, nearest, distance))


def test_clusters_equal_a_full_search(spark, data_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").collect()]
    found = jobs.vector_clusters_job(spark, f"{data_dir}/sf0.001")
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 8, 10)


@pytest.mark.parametrize("k", [1, 2, 5, 12])
def test_clusters_of_tied_and_repeated_vectors(spark, k):
    spots = np.random.default_rng(k).integers(-2, 3, (60, 3)).tolist()  # few distinct points, so many equal distances
    rows = [(i, [float(x) / 4 for x in p]) for i, p in enumerate(spots)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int")
    assert sorted(map(tuple, cluster_vectors(vectors, k=k, rounds=4, size=3).collect())) == plain_clusters(rows, k, 4)


def test_unusable_vectors_have_no_cluster(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, [1.0]), (4, [nan, 0.0]), (5, [inf, 0.0]), (6, [None, 0.0]), (7, []), (8, [1e30, -1e30])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(r.vec_id for r in cluster_vectors(vectors, size=2).collect()) == [1, 1, 8]
    assert cluster_vectors(vectors.where("vec_id = 2"), size=2).collect() == []


# ---------------------------------------------------------------- packing


def sequences(pieces):
    """The pieces of each sequence in order, which must leave no gap."""
    found = defaultdict(list)
    for piece in sorted(pieces, key=lambda p: p.offset):
        held = found[piece.sequence_id]
        assert piece.offset == sum(p.length for p in held) and piece.length > 0
        held.append(piece)
    return list(found.values())


def test_packed_tokens_are_those_of_the_texts(spark, documents, ranks, byte_tokenizer):
    special = spark.createDataFrame([(20, "before <|endoftext|> after"), (21, "<|endoftext|>")], "doc_id long, text string")
    docs = documents.select("doc_id", "text", F.lit(1).alias("start")).unionByName(special.withColumn("start", F.lit(1)))
    pieces = pack_examples(docs, ranks, Limits(tokens=128, segments=4)).collect()
    texts = Counter((r.doc_id, tuple(byte_tokenizer.encode(r.text or "", add_special_tokens=False).ids) + (0,)) for r in docs.collect())
    whole = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert len(p.ids) == 4 * p.length
        whole[p.doc_id].append(p)
    for (doc, ids), copies in texts.items():
        for start in {p.start for p in whole[doc]}:
            same = [p for p in whole[doc] if p.start == start]
            assert len(same) <= copies
            assert all(tuple(np.frombuffer(p.ids, "<u4")) == ids[start : start + p.length] and p.doc_tokens == len(ids) for p in same)
        assert sum(p.length for p in whole[doc]) == copies * len(ids)
    for held in sequences(pieces):
        size = sum(p.length for p in held)
        assert size <= 128 and len(held) <= 4 and (size == 128 or size & size - 1 == 0)


def test_answers_and_segments_have_limits_of_their_own(spark, ranks):
    # Made-up questions and answers of many lengths.
    rows = [(i, "why " * (i % 40), "so " * (i % 23 + 1)) for i in range(400)]
    chats = spark.createDataFrame(rows, "id int, question string, answer string").repartition(2)
    limits = Limits(tokens=200, segments=5, loss=50)
    pieces = pack_examples(chats, ranks, limits, cut=False, text="answer", prompt="question", id_column="id").collect()
    assert len(pieces) == 400 and all(p.start == 0 and p.length == p.doc_tokens for p in pieces)
    held = sequences(pieces)
    assert all(sum(p.length for p in s) <= 200 and len(s) <= 5 and sum(p.n_loss for p in s) <= 50 for s in held)
    needs = [sum(p.length for p in pieces) / 200, len(pieces) / 5, sum(p.n_loss for p in pieces) / 50]
    assert len(held) <= 1.15 * max(needs) + 2
    tight = pack_examples(chats, ranks, Limits(tokens=60, segments=3, loss=10), text="answer", prompt="question", id_column="id").collect()
    assert all(sum(p.n_loss for p in s) <= 10 and len(s) <= 3 for s in sequences(tight))
    assert sum(p.length for p in tight) == sum(p.length for p in pieces)


def test_packing_job(spark, data_dir, byte_tokenizer):
    pieces = jobs.packed_tokens_job(spark, f"{data_dir}/sf0.001").collect()
    docs = {r.doc_id: byte_tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    assert all(p.ids_crc32 == zlib.crc32(np.array(docs[p.doc_id][p.start : p.start + p.length], "<u4").tobytes()) for p in pieces)
    assert sum(p.length for p in pieces) == sum(map(len, docs.values()))
    assert all((size := sum(p.length for p in s)) == 1024 or size & size - 1 == 0 for s in sequences(pieces))


def test_packing_of_no_rows(spark, documents, ranks):
    assert pack_examples(documents.where("false"), ranks).collect() == []


# ---------------------------------------------------------------- alignment


def plain_alignment(rows, byte_tokenizer, ranks, model):
    """Each document on its own, comparing every two tokens of a group."""
    import base64

    byte_tokenizer.encode_special_tokens = True
    token = {int(rank): base64.b64decode(text) for text, rank in map(bytes.split, ranks.splitlines())}
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    piece = lambda i: bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for doc, text in rows:
        a, b = (byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids, sp.encode(text)) if text else ([], [])
        parts = [[token[i] for i in a], [piece(i) for i in b]]
        if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
            found.append((doc, 0, 0, [], Counter()))
            continue
        ends = [np.cumsum([len(t) for t in p]).tolist() for p in parts]
        groups, links, before = [], Counter(), 0
        for stop in sorted(set(ends[0]) & set(ends[1])):
            inside = [[i for i, e in enumerate(side) if before < e <= stop] for side in ends]
            groups.append("|".join(",".join(str(ids[i]) for i in side) for ids, side in zip((a, b), inside)))
            for i in inside[0]:
                for j in inside[1]:
                    if max(ends[0][i] - len(parts[0][i]), ends[1][j] - len(parts[1][j])) < min(ends[0][i], ends[1][j]):
                        links[a[i], b[j]] += 1
            before = stop
        found.append((doc, len(a), len(b), groups, links))
    count = Counter(pair for *_, links in found for pair in links)
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return sorted(
        (doc, n_a, n_b, len(groups), links.total(), sum(n for p, n in links.items() if count[p] == best[p[0]]), sum(count[p] * n for p, n in links.items()), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc, n_a, n_b, groups, links in found
    )


ODD = [
    "a", " ", "  ", "\n", "a\nb \n c", "x   y  z", " lead", "trail  ", "a▁b", "tab\tq \t z", "\x1c a\x1c b", "é… b c” d", "<s> </s> <|endoftext|> q", "\0 a",
    "日本語 の テスト 😀 ok", "\r\n a\r\n\r\nb ", "ﬁ Å Å", "'s don't 'S", "　a b", "\x85 b \x85c", "a ̀b", None, "", "a", "a", "w" * 3000,
]


@pytest.mark.parametrize("frequent", [1 << 20, 3])
def test_alignment_equals_a_plain_one(spark, ranks, model, byte_tokenizer, frequent, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)  # with 3, nearly all pairs take the way of the rare ones
    rows = list(enumerate(ODD))
    docs = spark.createDataFrame([(i, t, b"k", 5) for i, t in rows], "doc_id long, text string, key binary, pair int").repartition(3)
    assert sorted(map(tuple, align_tokenizers(docs, ranks, model).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect())) == plain_alignment(rows, byte_tokenizer, ranks, model)


def test_alignment_job_and_empty_table(spark, data_dir, documents, ranks, model, byte_tokenizer):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    assert sorted(map(tuple, jobs.aligned_tokenizers_job(spark, f"{data_dir}/sf0.001").collect())) == plain_alignment(rows, byte_tokenizer, ranks, model)
    assert align_tokenizers(documents.where("false"), ranks, model).collect() == []
