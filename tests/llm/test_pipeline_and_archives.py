"""The corpus pipeline on awkward documents, and archive records of other writers.  All texts are made up for the tests."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sylvan.llm import quality, similar, topk, warc


def _say(rng, n):
    parts = ["ta", "ren", "lo", "mi", "est", "or", "un", "ka", "sel", "di"]
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(2, 5))) for _ in range(n))


def test_pipeline_keeps_repeated_rows_and_further_columns(spark, scratch):
    rng = random.Random(8)
    texts = [_say(rng, 60) for _ in range(240)]
    rows = [(i, t) for i, t in enumerate(texts)]
    # A repeated row, an id with two texts, rows without an id or a text.
    rows += [rows[0], (1, _say(rng, 70)), (None, _say(rng, 50)), (None, _say(rng, 40)), (900, None)]
    docs = spark.createDataFrame(
        [(i, t, "en", "web", len(t or ""), 0.5, 7, "here", False, 3.0) for i, t in rows],
        "doc_id bigint, text string, lang string, source string, n_chars bigint, rate double, copies int, places string, keep boolean, perplexity double",
    )
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(2, 150)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == [*docs.columns, "token_ids"]
    got = out.collect()
    assert all((r["rate"], r["copies"], r["places"], r["keep"], r["perplexity"]) == (0.5, 7, "here", False, 3.0) for r in got)
    kept = {r["text"] for r in got}
    # Only the classifier's quantile may cost single documents.
    assert len(kept & {t for _, t in rows if t}) >= 0.97 * 243
    assert sum(r["text"] == texts[0] for r in got) <= 1


def test_repeated_rows_come_back_once_each(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text)] * 3 + [(2, text + " more"), (3, "else"), (3, "else"), (4, ""), (4, None)]
    found = similar.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3)] * 3 + [(2, 1, 3), (3, 3, 1), (3, 3, 1), (4, 4, 0), (4, 4, 0)]


def test_vectors_too_long_for_exact_scores_are_refused(spark):
    df = spark.createDataFrame([(i, [1e6, float(i)]) for i in range(5)], "vec_id bigint, embedding array<double>")
    with pytest.raises(ValueError, match="too long"):
        topk.top_k(df, F.col("vec_id") == 0, 2)
    got = topk.top_k(df, F.col("vec_id") == 0, 2, scale=1.0).collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(1, 10**12), (2, 10**12)]


def test_key_filter_misses_no_key(spark):
    keys = spark.range(0, 3000, 3).select(F.col("id").alias("k"))
    slots = spark.range(3000).select("id", quality.slot_of(F.col("id")).alias("slot")).collect()
    found = quality.flagged(quality.key_flags(keys), pa.array([r["slot"] for r in slots]))
    ids = {r["id"] for r, hit in zip(slots, found) if hit}
    assert set(range(0, 3000, 3)) <= ids and len(ids) < 1010


def _record(kind, content_type, block, digest=None):
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: {content_type}\r\nContent-Length: {len(block)}\r\n"
    head += f"WARC-Payload-Digest: {digest}\r\n" if digest else ""
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def test_records_of_other_writers_are_read():
    page = b"HTTP/1.1 200 OK\r\n\r\n<p>hi</p>"
    answer = b"20260101000000\r\nexample.org. 60 IN A 192.0.2.1"
    sha = lambda data: hashlib.sha1(data).digest()
    lower = "sha1:" + base64.b32encode(sha(b"<p>hi</p>")).decode().lower()
    records = [
        _record("response", "application/http; msgtype=response", page, lower),
        _record("response", "application/http", page, "sha1:" + sha(b"<p>hi</p>").hex().upper()),
        _record("response", "text/dns", answer, "sha1:" + base64.b32encode(sha(answer)).decode()),
    ]
    wrong = _record("response", "application/http", page, "sha1:" + base64.b32encode(sha(b"other")).decode())
    together = gzip.compress(b"".join(records))
    data = b"".join(records) + wrong + together + gzip.compress(wrong)
    found = list(warc.Archive(pa.BufferReader(data)).records())
    assert [r is not None for _, _, r in found] == [True] * 3 + [False] + [True] * 3 + [False]
    assert {(at, n) for at, n, r in found[4:7]} == {(len(b"".join(records) + wrong), len(together))}
    assert warc._row("f", *found[2], True)["payload"] == answer
