import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from eventlens.llm import lattice, repeats, subwords
from eventlens.llm.language import fit_language_filters, identify_language
from eventlens.llm.packing import pack_documents
from eventlens.llm.quality import POLICIES, ablations, passes, quality_ledger
from eventlens.llm.repeats import remove_repeats
from eventlens.llm.simhash import simhash_components
from eventlens.llm.subwords import Vocabulary, decode_subwords, encode_subwords

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ordered(rows):
    return sorted(rows, key=repr)


def test_language_is_learned_and_odd_texts_are_undetermined(spark, documents, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    filters = fit_language_filters(docs.where("doc_id % 4 <> 2"))
    held = identify_language(docs.where("doc_id % 4 = 2"), filters).join(docs, "doc_id").where("lang is not null and length(text) > 100")
    right, total = held.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right > 0.97 * total
    got = identify_language(documents, filters).collect()
    assert len(got) == documents.count()
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {3, 4, 5, 6}
    assert all(0 <= r.score <= 1 for r in got)
    nothing = fit_language_filters(documents.where("false"))
    assert {r.lang_pred for r in identify_language(documents, nothing).collect()} == {"und"}
    assert identify_language(documents.where("false"), filters).count() == 0


def test_more_languages_than_bits_in_a_word(spark):
    """Invented languages, each with letters of its own."""
    rng = np.random.default_rng(7)
    rows = [(i, " ".join("".join(map(chr, 0x4E00 + 20 * i + rng.integers(0, 20, 4))) for _ in range(60)), f"l{i:03}") for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_language(docs, fit_language_filters(docs)).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in got) == [(i, lang) for i, _, lang in rows]


def measured(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_equal_plain_python(documents):
    got = quality_ledger(documents).collect()
    texts = documents.select("doc_id", "text").collect()
    assert ordered((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == ordered((r.doc_id, *measured(r.text)) for r in texts)


def test_ablation_counts_what_each_rule_alone_rejects(documents):
    ledger = quality_ledger(documents)
    kept = ledger.where(passes("web-1")).count()
    for row in ablations(ledger, "web-1").collect():
        bit = 1 << list(POLICIES["web-1"]).index(row.rule)
        assert ledger.where((F.col("failures").bitwiseAND(F.lit(~bit)) == 0)).count() == kept + row.n_gained


def fingerprint(text, n=3):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(documents):
    rows = [(r.doc_id, fingerprint(r.text)) for r in documents.collect()]
    group = {p: p for _, p in rows}
    for _ in group:
        for a, b in combinations(group, 2):
            if (a ^ b).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    first = {g: min((i for i, p in rows if group[p] == g and i is not None), default=None) for g in group.values()}
    got = simhash_components(documents).collect()
    assert ordered((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == ordered((i, p, first[group[p]]) for i, p in rows)
    assert simhash_components(documents.where("false")).count() == 0


def test_vantage_points_find_every_link():
    from eventlens.llm.simhash import _links

    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**63, 300, dtype=np.uint64)
    near = [s ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for s in seeds for a, b in rng.integers(0, 64, (6, 2))]
    points = np.unique(np.concatenate([seeds, near]))
    group = np.arange(len(points))
    linked = np.bitwise_count(points[:, None] ^ points) <= 2
    while (new := np.where(linked, group, len(points)).min(axis=1)).tolist() != group.tolist():
        group = new
    a, b = _links(points, 2)
    found = np.arange(len(points))
    found[np.searchsorted(points, a)] = np.searchsorted(points, b)
    assert len({(x, y) for x, y in zip(group.tolist(), found.tolist(), strict=True)}) == len(set(group.tolist())) == len(set(found.tolist()))


def without_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int(np.sum(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        yield bytes(np.frombuffer(d, np.uint8)[~gone]), len(d), int(gone.sum()), runs


def test_repeated_passages_equal_a_count_of_all_strings(spark, documents):
    rng = np.random.default_rng(5)
    passage = "".join(map(chr, rng.integers(97, 123, 400)))
    pieces = [passage[a : a + n] for a, n in zip(rng.integers(0, 300, 40), rng.integers(10, 200, 40), strict=True)]
    made = spark.createDataFrame([(100 + i, p + "é" * (i % 3) + "".join(map(chr, rng.integers(97, 123, 30))) + pieces[i - 7]) for i, p in enumerate(pieces)], "doc_id long, text string")
    docs = documents.select("doc_id", "text").union(made)
    rows = docs.collect()
    for length in (60, 200):
        want = [(r.doc_id, *w) for r, w in zip(rows, without_repeats([r.text for r in rows], length), strict=True)]
        got = [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs, length).collect()]
        assert ordered(got) == ordered(want)
    assert remove_repeats(docs.where("false")).count() == 0


def test_slices_of_a_common_passage_are_spread_over_bundles(spark, monkeypatch):
    rng = np.random.default_rng(6)
    letters = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    passage = letters(400)
    texts = [letters(300) + passage + letters(300) for _ in range(300)]
    texts += [texts[0][150:500], texts[1][350:900], texts[2]]
    rows = repeats._keyed(spark.createDataFrame([(min(i, 301), t) for i, t in enumerate([*texts, texts[2]])], "doc_id long, text string"), "doc_id")
    spread, bundle_bytes = repeats._spread, 20_000
    largest = []

    def watched(*args):
        places = spread(*args)
        sizes = places.select("anchor", "content", (F.col("stop") - F.col("start")).alias("size")).distinct().groupBy("anchor").agg(F.sum("size").alias("size"))
        largest.append(sizes.agg(F.max("size")).first()[0])
        return places

    monkeypatch.setattr(repeats, "_spread", watched)
    found = {}
    for size in (bundle_bytes, 1 << 30):
        spans = repeats.repeated_spans(rows, 200, size).collect()
        found[size] = {(r.key.id, r.key.hash, i) for r in spans for i in range(r.start, r.stop)}
    assert found[bundle_bytes] == found[1 << 30] and len(found[bundle_bytes]) > 300 * 400
    assert largest[0] <= bundle_bytes < largest[1]


def test_subwords_decode_to_the_exact_text(documents, model):
    plain = encode_subwords(documents, model, dropout=0)
    varied = encode_subwords(documents, model, dropout=0.3, seed=1)
    texts = ordered((r.doc_id, r.text or "") for r in documents.collect())
    for encoded in (plain, varied):
        assert ordered((r.doc_id, r.text) for r in decode_subwords(encoded, model).collect()) == texts
    assert ordered(varied.collect()) == ordered(encode_subwords(documents, model, dropout=0.3, seed=1).collect())
    assert ordered(varied.collect()) != ordered(encode_subwords(documents, model, dropout=0.3, seed=2).collect())
    known = sentencepiece.SentencePieceProcessor(model_proto=model)
    by_id = {r.doc_id: r.ids for r in plain.collect()}
    for row in documents.where("doc_id in (1, 2, 7)").collect():
        assert by_id[row.doc_id] == known.encode(row.text)


def test_words_segmented_together_equal_words_segmented_alone(model):
    vocabulary = Vocabulary(model)
    words = [" internationalisation", " a", "b", "\n", "    ", " été", " 漢字", " 🦆x", " " + "aaab" * 40, " the", "ooooooo", " ...!?"]
    keys = np.arange(len(words), dtype=np.uint64) * np.uint64(77)
    for dropout in (0, 0.1, 0.6, 1):
        together = [np.frombuffer(ids, np.int32).tolist() for ids in vocabulary.segment_all(words, keys, dropout)]
        assert together == [vocabulary.segment(word, int(key), dropout) for word, key in zip(words, keys, strict=True)]
    assert vocabulary.segment_all([], keys[:0], 0.1) == []


def test_every_occurrence_of_a_word_draws_its_own_merges(spark, model):
    texts = spark.createDataFrame([(i, "internationalisation " * 500) for i in range(4)], "doc_id long, text string")
    vocabulary, found, whole = Vocabulary(model), Counter(), Vocabulary(model).segment(" internationalisation", 0, 0)
    for row in encode_subwords(texts, model).collect():
        word = []
        for i in row.ids:
            if vocabulary.text[i].startswith(b" ") and word:
                found[tuple(word)] += 1
                word = []
            word.append(i)
    assert len(found) > 20
    assert 0.9 ** len("internationalisation") < found[tuple(whole)] / found.total() < 0.9


def test_kept_segmentations_change_no_result(model):
    vocabulary, plain = Vocabulary(model), {}
    words = [" internationalisation", " a", "\n", " été", " 🦆x", " " + "aaab" * 40, " the", "ooooooo"]
    word = np.tile(np.arange(len(words)), 50)
    keys = np.random.default_rng(1).integers(0, 2**32, len(word), dtype=np.uint64)
    for dropout in (0, 0.1, 0.6, 1):
        assert vocabulary.segment_places(words, word, keys, dropout, plain) == vocabulary.segment_all([words[i] for i in word], keys, dropout)
    assert vocabulary.segment_places([], word[:0], keys[:0], 0.1, plain) == []


def test_words_of_a_batch_are_those_of_each_text():
    texts = ["a  b", " \n \n\n x", "", "é\n", None, "\n", "  ", "a b\nc  ", "x\n\ny"]
    words, word, ends = subwords._words(pa.array(texts))
    found = [[words[i] for i in word[s:e]] for s, e in zip(ends, ends[1:])]
    assert found == [re.findall(r" +[^ \n]*|[^ \n]+|\n", f" {text or ''}") for text in texts]


def test_lattice_sums_over_all_segmentations(model):
    pieces = lattice._vocabulary_pieces(model)
    weight = dict(zip(pieces.hashes.tolist(), pieces.logs.tolist(), strict=True))

    def chance(piece):
        data = np.frombuffer(piece, np.uint8)
        key = int(lattice.span_hash(lattice.running(data), np.array([0]), np.array([len(data)]))[0])
        return math.exp(weight[key]) if key in weight else 0.0

    words = ["other", "a", "é!", "interna"]
    for word, log in zip(words, lattice._forward(pa.array(words, pa.large_string()), pieces)[0], strict=True):
        text = b" " + word.encode()
        total = 0.0
        for cuts in range(2 ** (len(text) - 1)):
            at = [0, *(i + 1 for i in range(len(text) - 1) if cuts >> i & 1), len(text)]
            total += math.prod(chance(text[a:b]) for a, b in zip(at, at[1:], strict=False))
        assert math.isclose(math.exp(log), total, rel_tol=1e-9)


def test_long_words_score_like_short_ones(model, monkeypatch):
    pieces = lattice._vocabulary_pieces(model)
    words = pa.array(["other", "", "ab中é+/0" * 90, "x" * 300, "interna" * 200], pa.large_string())
    logs, used = lattice._forward(words, pieces, fit=True)
    monkeypatch.setattr(lattice._forward_long, "__defaults__", (97,))
    cut_logs, cut_used = lattice._forward(words, pieces, fit=True)
    monkeypatch.setattr(lattice, "LONG", 1 << 30)
    for got, want in zip((logs, used, cut_logs, cut_used), lattice._forward(words, pieces, fit=True) * 2, strict=True):
        assert np.allclose(got, want, rtol=1e-9, atol=1e-6)


def test_text_scores_equal_plain_counts(documents, model):
    rows = [(r.doc_id, WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))) for r in documents.collect()]
    used = Counter(w for i, words in rows if i is not None and i % 3 for w in [*words, None])
    total, kinds = sum(used.values()), len(used)
    want = [(i, len(w) + 1, sum(used[x] > 0 for x in [*w, None]), total, round(sum(math.log10((used[x] + 1) / (total + kinds + 1)) for x in [*w, None]), 6)) for i, w in rows]
    got = lattice.score_texts(documents, F.col("doc_id") % 3 != 0, model).collect()
    assert ordered((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == ordered(want)
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)
    assert lattice.score_texts(documents.where("false"), F.lit(True), model).count() == 0
    assert all(math.isfinite(r.score) for r in lattice.score_texts(documents, F.lit(False), model).collect())


def test_packed_sequences_hold_every_byte_once_and_no_conflict(documents):
    got = pack_documents(documents, F.octet_length("text"), F.xxhash64("text"), capacity=1000, per_source=2).collect()
    placed = [r for r in got if r.sequence is not None]
    assert sum(r.length for r in got) == sum(len((r.text or "").encode()) for r in documents.collect())
    assert {r.doc_id for r in got if r.sequence is None} == {3, 4}
    for sequence in {r.sequence for r in placed}:
        own = sorted((r for r in placed if r.sequence == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) <= 1000 and len(own) <= 2
        assert len([r for r in own if r.doc_id == 2]) <= 1
    assert pack_documents(documents.where("false"), F.octet_length("text"), F.xxhash64("text")).count() == 0
