"""The trie of conversations against all prefixes written out, on made-up chats."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from daybook.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def chats(seed, n=70):
    """Made-up turns; many conversations share openings, repeat others or end early."""
    dice = random.Random(seed)
    made = {}
    for c in range(n):
        base = list(made[dice.choice(list(made))]) if made and dice.random() < 0.7 else []
        more = [(dice.choice(["user", None, "bot"]), dice.choice(["hi", "", None, "a b  c", "long talk\nhere"]))]
        made[c * 7] = base[: dice.randrange(12)] + more * dice.choice([0, 1, 1, 2, 9])
    return made


def expected(made):
    members, words = defaultdict(list), {}
    for c, turns in made.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
            words[turns[:depth]] = len(re.findall(r"[^\x20\x09-\x0D]+", turns[depth - 1][1])) if depth else 0
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = [c for c in sorted(convs) if len(made[c]) == len(node)]
        rows.append(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                len(children[node]),
                sum(not children[other] for other in below),
                sum((len(members[other]) - 1) * words[other] for other in below),
                sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return rows


def test_two_fattest_numbers():
    for low in range(40):
        for high in range(low + 1, 41):
            assert trie.two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda x: x & -x)


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_equal_all_prefixes_written_out(spark, monkeypatch, seed):
    monkeypatch.setattr(trie, "IDS_PER_CHUNK", 50)
    made = chats(seed)
    rows = [(c, None if i == 0 else i, *turn, "other") for c, turns in made.items() for i, turn in enumerate(turns)]
    rows += [(None, 0, "user", "belongs nowhere", None)]
    random.Random(seed).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in made] + [(None,)], "conv_id long")
    found = trie.conversation_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(made), key=str)


def test_small_batches_insert_the_same_trie():
    for seed in range(60):
        made = chats(seed, 25)
        paths = [trie.Path(c, [(repr(t).encode(), 1) for t in turns]) for c, turns in sorted(made.items())]
        counts = defaultdict(int)
        for conv_id, _, node, _, _, n, _ in trie._batch_rows(paths):
            counts[node] += n
        true = defaultdict(int)
        for path in paths:
            for depth in range(path.length + 1):
                true[path[depth]] += 1
        assert dict(counts) == true


def test_an_empty_table_has_no_nodes(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
