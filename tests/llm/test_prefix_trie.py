"""The prefix trie against a plain one, and its queue against sorting."""

import hashlib
import random

import pytest

from sparkfit.llm import prefix_trie as trie
from tests.llm.conftest import same_rows


def plain_trie(turns, ids):
    """Every node's row, found by holding all beginnings in memory."""
    ids = sorted({i for i in ids if i is not None})
    paths = {i: [] for i in ids}
    for i, turn, role, text in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0)):
        if i in paths:
            paths[i].append((role or "", text or ""))
    nodes = {}
    for i in ids:
        for d in range(len(paths[i]) + 1):
            nodes.setdefault(tuple(paths[i][:d]), []).append(i)
    children = {}
    for node in nodes:
        if node:
            children.setdefault(node[:-1], []).append(node)
    totals, out = {}, []
    for node in sorted(nodes, key=len, reverse=True):
        below = [totals[c] for c in children.get(node, [])]
        own = (len(nodes[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
        ends = ",".join(str(i) for i in nodes[node] if len(paths[i]) == len(node))
        out.append((nodes[node][0], len(node), nodes[node[:-1]][0] if node else None, len(nodes[node]), len(below), *totals[node],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_turns():
    """Chat turns made up for the test: a crowd with one beginning, copies, a very long conversation, nulls and empty ones."""
    rng, turns = random.Random(4), []
    for i in range(400):
        same = i % 3 == 0
        length = 900 if i == 7 else 3 if same else rng.randrange(6)
        turns += [(i, t, "user" if t % 2 else None, f"é{t}" if same or t < rng.randrange(4) else rng.choice(["", None, "ja", "x" * 5000]))
                  for t in range(length)]
    return [*turns, (None, 1, "user", "a"), (5000, 0, "user", "not listed"), (401, 1, "b", "later"), (401, None, "a", "first")]


@pytest.mark.parametrize("crowd", [1000, 20, 1])
@pytest.mark.parametrize("queued", [200_000, 6])
def test_trie_agrees_with_a_plain_one(spark, monkeypatch, crowd, queued):
    monkeypatch.setattr(trie, "CROWD", crowd)
    turns, ids = made_up_turns(), [*range(402), 3, None, 999]
    df = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, depth int")
    same_rows(trie.prefix_trie(df, spark.createDataFrame([(i,) for i in ids], "conv_id long"), queued), plain_trie(turns, ids))


def test_no_conversations_give_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.prefix_trie(turns, turns).count() == 0


def test_full_queue_keeps_its_order(tmp_path):
    rng, queue, waiting = random.Random(1), trie.SpillingQueue(str(tmp_path), limit=50), []
    for key in range(300):
        for _ in range(rng.randrange(8)):
            item = (rng.randrange(key, 300), rng.random())
            queue.push(item)
            waiting.append(item)
        assert sorted(queue.take((key,))) == sorted(i for i in waiting if i[0] == key)
        waiting = [i for i in waiting if i[0] != key]
    assert not list(tmp_path.iterdir())
