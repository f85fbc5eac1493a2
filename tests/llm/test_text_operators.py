"""The text operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sylvan.llm import bpe, fingerprints, mixing, quality, repeats, sequences, sharding, similar, topk, warc
from sylvan.llm.components import components
from sylvan.llm.words import hash_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [
    None, "", " \t\n", "one", "two  words", "A.B, c!! it's WE'LL", "<|endoftext|>x <|STARTOFTEXT|>", "aaaa aaaaaaa",
    "İstanbul ΣΑΣ é é ½ ٣", "日本語テキスト🙂👍🏽", "a\xa0b c \x1c d", "x" * 5000, "word. " * 3000,
]


def _words(rng, n, kinds=400):
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [_words(rng, rng.randrange(1, 160)) for _ in range(40)]
    passage = _words(rng, 45)
    shared = [f"{_words(rng, 30)}\n{passage} {_words(rng, 20)}" for _ in range(12)]
    long = _words(rng, 200, 10_000)
    near = [long.replace(long.split()[i], f"new{i}", 1) for i in range(0, 60, 5)]
    return ODD + base + base[:6] + shared + near + [passage * 2]


@pytest.fixture(scope="module")
def docs(spark, texts):
    keys = random.Random(6).sample(range(1000), len(texts))
    rows = [(k, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None) for i, (k, t) in enumerate(zip(keys, texts))]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(5)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _by_key(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_encoding_agrees_with_the_library(docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    both = bpe.decode(bpe.encode(docs.withColumn("token_ids", F.lit("old")), vocabulary), vocabulary)
    for row in both.collect():
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == want
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)


def test_sequence_files_hold_every_id_in_key_order(docs, vocabulary, spark, scratch):
    library = Tokenizer.from_file(vocabulary)
    files = sequences.write_sequences(docs, scratch, sequences.library_encoder(spark, vocabulary), end_id=1, length=64)
    got = _by_key(sequences.read_documents(files), "start", "n_tokens", "ids_crc32")
    start = 0
    for row in docs.sort("doc_id").collect():
        ids = np.array(library.encode(row["text"] or "", add_special_tokens=False).ids + [1], "<u4")
        assert got[row["doc_id"]] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    table = pa.ipc.open_file(pa.memory_map(files.first()["tokens_file"])).read_all()
    assert table.schema.field("input_ids").type == pa.list_(pa.uint16(), 64)
    assert sum(pa.compute.sum(c.flatten()).as_py() for c in table.column("mask").chunks) == files.sort("part").first()["tokens"]


def test_shards_are_near_equal_and_keep_equal_texts_together(docs):
    rows = sharding.shard_by_bytes(docs, 4).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert len(rows) == docs.count()
    place, loads, slots = {}, [0] * 4, {}
    for r in rows:
        assert r["size"] == len((r["text"] or "").encode()) + 8
        assert place.setdefault(r["text"] or "", r["shard"]) == r["shard"]
        loads[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = {}
    for r in rows:
        groups[r["text"] or ""] = groups.get(r["text"] or "", 0) + r["size"]
    # The largest group cannot be split; the others even each other out.
    assert max(loads) <= max(max(groups.values()), sum(loads) // 4 + 200)


def test_differencing_finds_an_even_split():
    assert sharding.difference([], 3) == []
    parts = sharding.difference([[8], [7], [6], [5], [4]], 2)
    loads = [sum(n for n, (p,) in zip([8, 7, 6, 5, 4], parts) if p == s) for s in range(2)]
    assert sorted(loads) == [14, 16]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.randrange(0, 50)) for i in range(2000)] + [(5000, "tiny", 10)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    mixed = mixing.repeat_to_targets(df, [1, 2, 3])
    sums = mixed.groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.col("size") * F.col("copies")).alias("taken")
    ).collect()
    assert sum(r["target"] for r in sums) == pytest.approx(sum(r[2] for r in rows))
    for r in sums:
        assert r["target"] <= 3 * r["size"] + 1e-6
        assert r["taken"] == pytest.approx(r["target"], rel=0.02)
    assert mixing.emit_copies(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(900, 8)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (920, [1.0] * 7 + [float("nan")]), (940, [None] * 8)]
    got = topk.top_k(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0, 5)
    whole = np.floor(vectors * 64).astype(int)
    want = []
    for q in range(0, 900, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        want += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == want


def test_fingerprints_share_passages_at_any_offset(docs):
    rng = random.Random(2)
    body = _words(rng, 400, 5000)
    a, b, c = fingerprints.fingerprints(pa.array([body, "moved " + body, _words(rng, 400, 5000)]))
    assert fingerprints.likeness(a[None], b[None])[0] > 0.9
    assert fingerprints.likeness(a[None], c[None])[0] < 0.1
    rows = fingerprints.compare_with_edits(docs).sort("doc_id").collect()
    plain = [r["text"] or "" for r in docs.sort("doc_id").collect()]
    assert len(rows) == len(plain)
    prints = {}
    for r, text, following in zip(rows, plain, plain[1:] + plain[:1]):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and r["n_chars"] == len(text)
        assert prints.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        assert 0 <= r["near_next"] <= 1 and 0 <= r["near_edited"] <= 1


def test_similar_documents_equal_brute_force(docs):
    sets = {}
    for r in docs.collect():
        w = WORD.findall(r["text"] or "")
        sets[r["doc_id"]] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for a, b in itertools.combinations(sorted(sets), 2):
        both = sets[a] | sets[b]
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(both):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    assert max(links.values()) > 5
    assert _by_key(similar.similar_documents(docs), "class_id", "links") == {i: (root[i], links[i]) for i in sets}


def test_documents_without_an_id_stay(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, "other words")]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == [rows[0], rows[2], rows[3]]


def test_large_groups_meet_in_chunks(docs, monkeypatch):
    want = _by_key(similar.similar_documents(docs), "class_id", "links")
    monkeypatch.setattr(similar, "CHUNK", 4)
    assert _by_key(similar.similar_documents(docs), "class_id", "links") == want


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, 101: 100}


def words_left(docs, window):
    """Number of words, number removed and the words left of each document, by trying every window."""
    seen, want = set(), {}
    for r in docs.sort("doc_id").collect():
        w = WORD.findall(r["text"] or "")
        gone = [False] * len(w)
        for s in range(len(w) - window + 1):
            run = tuple(w[s : s + window])
            if run in seen:
                gone[s : s + window] = [True] * window
            seen.add(run)
        want[r["doc_id"]] = (len(w), sum(gone), [x for x, g in zip(w, gone) if not g])
    return want


def words_kept(docs, window):
    got = _by_key(repeats.remove_repeats(docs, window), "n_words", "n_removed", "text")
    return {k: (n, m, WORD.findall(t or "")) for k, (n, m, t) in got.items()}


def test_repeated_windows_equal_brute_force(docs):
    want = words_left(docs, 20)
    assert words_kept(docs, 20) == want
    assert sum(v[1] for v in want.values()) > 500


@pytest.mark.parametrize("window", [2, 6, 20, 40])
def test_common_phrases_in_many_contexts(spark, window):
    rng = random.Random(window)
    word = lambda: f"w{rng.randrange(300)}"
    phrase = [word() for _ in range(window * 3 // 4)]
    passages = [[word() for _ in range(window + 5)] for _ in range(3)]
    texts = [" ".join([word() for _ in range(30)] + phrase + rng.choice(passages) + phrase + [word()]) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, "", "w1"])), "doc_id bigint, text string").repartition(5)
    want = words_left(docs, window)
    assert words_kept(docs, window) == want
    assert 0 < sum(v[1] for v in want.values()) < sum(v[0] for v in want.values())


def test_archives_are_salvaged_around_damage(spark, scratch):
    pages = [(i, f"http://x/{i}", ["same", None, f"<p>page {i}</p>" * 40][i % 3]) for i in range(30)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)
    files = warc.write_archives(df, scratch, "2026-01-01T00:00:00Z")
    rows = warc.read_archives(files).collect()
    assert [r["record_type"] for r in rows].count("revisit") == 18 and len(rows) == 30
    path = files.first()["file"]
    with open(path, "rb") as file:
        data = bytearray(file.read())
    hit = sorted((r["offset"], r["length"]) for r in rows)[4]
    data[hit[0] + 30] ^= 255  # Deliberate damage to one record.
    found = list(warc.Archive(pa.BufferReader(bytes(data) + b"torn")).records())
    assert [(o, n) for o, n, r in found if r is None] == [hit, (len(data), 4)]
    assert len(found) == 31
    plain = b"junk" + warc.record(1, None, b"a\r\n\r\nb", None, "2026") + b"WARC/1.1 broken" + warc.record(2, "u", b"", 1, "2026")
    assert [r and r.fields["warc-type"] for _, _, r in warc.Archive(pa.BufferReader(plain)).records()] == [None, "response", None, "revisit"]


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(9)
    parts = ["ta", "ren", "lo", "mi", "est", "or", "un"]
    word = lambda: "".join(rng.choice(parts) for _ in range(rng.randrange(1, 4)))
    good = [" ".join(word() for _ in range(80)) for _ in range(300)]
    junk = [" ".join(word().upper() + "!!" for _ in range(80)) for _ in range(50)]
    rows = [(i, t, "xx") for i, t in enumerate(good + junk + [None, ""])]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    keep = _by_key(quality.classify(df, df.where("doc_id < 150")), "keep")
    assert np.mean([keep[i][0] for i in range(150, 300)]) > 0.97
    assert not any(keep[i][0] for i in range(300, 352))


def test_classifier_rejects_ordinary_words_repeated(spark):
    rng = random.Random(4)
    parts = ["ta", "ren", "lo", "mi", "est", "or", "un", "ka", "sel", "di"]
    word = lambda: "".join(rng.choice(parts) for _ in range(rng.randrange(2, 5)))
    good = [" ".join(word() for _ in range(rng.randrange(20, 200))) for _ in range(300)]
    poor = [" ".join(good[i].split()[: 1 + i % 5] * 40) for i in range(150, 200)]
    rows = [(i, t, "xx") for i, t in enumerate(good + poor)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    keep = _by_key(quality.classify(df, df.where("doc_id < 150")), "keep")
    assert np.mean([keep[i][0] for i in range(150, 300)]) > 0.97
    assert not any(keep[i][0] for i in range(300, 350))


def _chance(texts: list[str], history: str, letter: str) -> float:
    """Interpolated Kneser-Ney by its definition, with the discounts used for tiny corpora."""
    full = Counter()
    for word in " ".join(texts).split():
        padded = " " * 5 + word + " "
        full.update(padded[i - 5 : i + 1] for i in range(5, len(padded)))
    counts = {6: full}
    for order in range(5, 0, -1):
        counts[order] = Counter()
        for gram, n in counts[order + 1].items():
            occurs = sum(m for g, m in full.items() if g.endswith(gram[1:]))
            counts[order][gram[1:]] = occurs if order > 1 and gram[1] == " " else counts[order][gram[1:]] + 1
    p = 1 / 64
    for order in range(1, 7):
        rare = [sum(c == i for c in counts[order].values()) for i in (1, 2, 3, 4)]
        assert not all(rare)
        off = lambda c: (0.5, 1.0, 1.5)[min(c, 3) - 1]
        after = {g: c for g, c in counts[order].items() if g[:-1] == history[len(history) - order + 1 :]}
        if after:
            c = after.get((history + letter)[-order:], 0)
            p = (c - (off(c) if c else 0) + sum(map(off, after.values())) * p) / sum(after.values())
    return p


def test_perplexity_follows_the_definition(spark):
    texts = ["the cat. the hat", "that thin cat", None, "", "hat zebra the"]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id int, text string, lang string")
    found = _by_key(quality.classify(df, df.where("doc_id < 2"), held_out=0), "perplexity")
    for i in (0, 1, 4):
        padded = [" " * 5 + w + " " for w in texts[i].split()]
        logs = [np.log(_chance(texts[:2], w[k - 5 : k], w[k])) for w in padded for k in range(5, len(w))]
        assert found[i][0] == pytest.approx(np.exp(-np.mean(logs)))
    assert found[2][0] is None and found[3][0] is None


def test_rare_grams_are_looked_up_by_a_join(spark, monkeypatch):
    rows = [(i, f"some text number {i % 7} of the {'abcdefg'[i % 7]}x kind", "en") for i in range(40)]
    df = spark.createDataFrame([*rows, rows[0], (None, "text of none", "en")], "doc_id int, text string, lang string")
    order = lambda: sorted(quality.classify(df, df.where("doc_id < 9")).collect(), key=str)
    before = order()
    monkeypatch.setattr(quality, "FREQUENT", 12)
    after = order()
    assert len(before) == len(after) == 42
    assert [r.keep for r in before] == [r.keep for r in after]
    assert [r.perplexity for r in after] == pytest.approx([r.perplexity for r in before])


def test_words_do_not_run_over_the_end_of_a_text():
    found = hash_words(pa.array(["ab", "cd", None, " ab\vcd ", "abcd"]))
    assert found.starts.tolist() == [0, 1, 2, 2, 4, 5]
    assert found.hashes[0] == found.hashes[2] and found.hashes[1] == found.hashes[3] and len(set(found.hashes)) == 3


def test_empty_tables(docs, vocabulary, spark, scratch):
    none = docs.where("doc_id < 0")
    assert bpe.encode(none, vocabulary).count() == 0
    assert sharding.shard_by_bytes(none, 4).count() == 0
    assert mixing.repeat_to_targets(none.withColumn("size", F.lit(1)), [1, 2]).count() == 0
    assert fingerprints.compare_with_edits(none).count() == 0
    assert similar.similar_documents(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert quality.classify(none, none).count() == 0
    assert sequences.read_documents(sequences.write_sequences(none, scratch, sequences.library_encoder(spark, vocabulary), 1)).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, scratch, "2026")).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert topk.top_k(vectors, F.col("vec_id") % 20 == 0, 5).count() == 0
