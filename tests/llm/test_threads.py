"""The prefix trie against one built in memory.  All chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from sylvan.llm.threads import SpillingQueue, prefix_trie


def _expected(turns, turnless=()):
    talks = defaultdict(list, {c: [] for c in turnless})
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    ends = defaultdict(list)
    for conv in sorted(talks):
        said = tuple(t[2:] for t in sorted(talks[conv]))
        ends[said].append(conv)
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves = sum(out[k][5] for k in below[node]) or 1
        saved = own + sum(out[k][6] for k in below[node])
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        above = members[node[:-1]][0] if node else None
        out[node] = (members[node][0], len(node), above, len(members[node]), len(below[node]), leaves, saved, digest)
    return sorted(out.values(), key=str)


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(3)
    rows = []
    for conv in range(-3, 60):
        for turn in range(rng.choice([1, 2, 3, 9])):
            text = rng.choice(["hello", "héllo", "", None]) if turn else "good morning"
            rows.append((conv, turn if turn else None, rng.choice(["user", None]) if turn == 2 else "user", text))
    rows += rows[5:9]  # repeated rows are turns of their own
    rows += [(70, i, "user", "tick" if i < 40 else "tock") for i in range(50)] + [(71, i, "user", "tick") for i in range(45)]
    return rows + [(None, 1, "user", "lost")]


@pytest.mark.parametrize(("stretch", "queue"), [(1024, 500_000), (3, 2)])
def test_trie_equals_one_built_in_memory(spark, turns, stretch, queue):
    df = spark.createDataFrame([(*t, 1) for t in turns], "conv_id bigint, turn bigint, role string, text string, depth int")
    turnless = spark.createDataFrame([(500,), (501,), (1,)], "conv_id bigint")
    got = prefix_trie(df.repartition(4), turnless, stretch=stretch, queue=queue)
    assert sorted((tuple(r) for r in got.collect()), key=str) == _expected(turns, [500, 501])


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0


def test_queue_adds_up_equal_keys_across_spilled_runs(scratch):
    queue = SpillingQueue(scratch, limit=3)
    rng = random.Random(1)
    sent = [((rng.randrange(6), 0), (1, i)) for i in range(40)]
    for entry in sent:
        queue.push(*entry)
    assert len(queue.runs) > 5
    for key in range(6):
        values = [v for k, v in sent if k == (key, 0)]
        assert queue.take((key, 0)) == (len(values), sum(v[1] for v in values))
