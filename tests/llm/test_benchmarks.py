"""Benchmark passages in documents, against a search word by word.  All texts are made up for the tests."""

import random
import re

import pytest

from sylvan.llm.benchmarks import overlap, remove_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _expected(text, items, length=10):
    words = _words(text)
    hit, found = [False] * len(words), set()
    for item_id, item in items:
        own = _words(item)
        n = min(length, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit[i : i + n] = [True] * n
                if item_id is not None:
                    found.add(str(item_id))
    return len(words), sum(hit), sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(4)
    say = lambda n, kinds=300: " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))
    items = [(i, say(rng.randrange(12, 40))) for i in range(20)]
    items += [(20, "Short one"), (21, "É"), (22, ""), (23, None), (None, say(15)), (3, say(14)), (30, items[0][1]), (31, say(1300))]
    texts = [None, "", "short ONE", "a short-one, é b", say(2000), items[31 - 4][1], "é" * 3000]
    for _, item in items[:12] + items[24:25]:
        part = item.split()[1:13]
        texts.append(f"{say(30)}, {' -- '.join(part).upper()}; {say(5)}")
        texts.append(" ".join(item.split()[:9]))
    texts += texts[7:9]
    docs = [(i // 2, t, "kept") for i, t in enumerate(texts)]
    return (
        spark.createDataFrame(docs, "doc_id bigint, text string, items string").repartition(3),
        spark.createDataFrame(items, "item_id bigint, text string"), items,
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 3000])
def test_overlap_equals_a_plain_search(tables, part_bytes):
    docs, items, rows = tables
    found = overlap(docs, items, part_bytes=part_bytes).collect()
    assert len(found) == docs.count() and any(r["overlap"]["n_hit"] for r in found)
    for row in found:
        got = row["overlap"]
        assert (got["n_words"], got["n_hit"], got["items"]) == _expected(row["text"], rows)
        assert sum(s["stop"] - s["first"] for s in got["spans"]) == got["n_hit"]
        assert row["items"] == "kept"


def test_removal_leaves_nothing_to_find_and_clean_texts_alone(tables):
    docs, items, rows = tables
    before = {r["text"] for r in docs.collect() if not _expected(r["text"], rows)[1]}
    whole = remove_overlap(docs, items, whole=True)
    assert whole.columns == docs.columns and {r["text"] for r in whole.collect()} == before
    cut = {r["text"] for r in remove_overlap(docs, items).collect()}
    assert before <= cut
    assert "a , é b" in cut  # Only ASCII letters are compared in lower case.


def test_empty_tables(tables):
    docs, items, _ = tables
    assert overlap(docs.limit(0), items).count() == 0
    assert {r["overlap"]["n_hit"] for r in overlap(docs, items.limit(0)).collect()} == {0}
