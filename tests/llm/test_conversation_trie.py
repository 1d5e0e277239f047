"""The prefix trie of conversations against a dictionary of all prefixes. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from delaylake.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def expected_nodes(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_equals_dictionary_of_prefixes(spark):
    rng = random.Random(9)
    conversations = {0: ()}
    for c in range(1, 150):
        start = conversations[rng.randrange(c)]
        shared = start[: rng.randint(0, len(start))]
        conversations[c] = shared + tuple((rng.choice(["user", "assistant", ""]), rng.choice(["hi", "a b c", "", "ok then"]))
                                          for _ in range(rng.choice([0, 1, 2, 3, 9])))
    conversations[150] = conversations[140] + (("user", "on and on"),) * 70
    conversations |= {200_000 + 40_000 * k: conversations[7] for k in range(20)}
    rows = [(c, None if k == 0 else k, r or None, t or None, "clash") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", ""))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected_nodes(conversations), key=key)


def test_without_conversations_or_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    root = prefix_trie(none, spark.createDataFrame([(4,), (9,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in root] == [(4, 0, None, 2, 0, 1, 0)]
