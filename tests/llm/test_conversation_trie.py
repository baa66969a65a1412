"""The prefix trie against one built in memory."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tributary.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node int, depth string"


def brute_force(rows, ids=()):
    said = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(said.get(c, []))] for c in {*said, *ids}}
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in said.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    below, nodes = {}, []
    for path in sorted(members, key=len, reverse=True):
        saved = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        below[path] = (sum(below[c][0] for c in children[path]) or 1, saved + sum(below[c][1] for c in children[path]))
        ends = ",".join(str(c) for c in sorted(members[path]) if len(said[c]) == len(path))
        nodes.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                      len(children[path]), *below[path], sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=str)


@pytest.fixture(scope="module")
def rows():
    """Invented chat turns: many copies of one conversation, null and empty values, one long conversation."""
    random.seed(5)
    rows = [(c, t, random.choice(["user", None]), random.choice(["yes", "no", "é", ""])) for c in range(60) for t in range(c % 6)]
    rows += [(c, t, "user", f"copied {t}") for c in range(100, 160) for t in range(3)]
    rows += [(7, None, "user", "no turn number"), (7, None, None, None), (None, 1, "user", "no conversation")]
    rows += [(500, t, "user", f"step {t}") for t in range(300)]
    return [(*r, 1, "extra") for r in rows]


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_nodes(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    silent = spark.createDataFrame([(900,), (7,), (901,), (None,)], "conv_id long")
    assert found(trie.conversation_trie(turns)) == brute_force(rows)
    assert found(trie.conversation_trie(turns, silent)) == brute_force(rows, [900, 901])


@pytest.mark.parametrize("share", [0.5, 1.0])
def test_estimates_that_are_too_high_change_nothing(spark, rows, monkeypatch, share):
    sketch = trie.count_min

    def crowded(digests, bits):
        cells = sketch(digests, bits)
        return np.where(np.random.default_rng(6).random(len(cells)) < share ** (1 / 3), trie.MANY, cells)

    monkeypatch.setattr(trie, "count_min", crowded)
    assert found(trie.conversation_trie(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)


def test_no_turns(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
