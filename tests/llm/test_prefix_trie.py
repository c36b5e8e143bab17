import random

import pytest

from adsight.llm import prefix_trie


def by_hand(conversations):
    """Nodes of ``{conv_id: [(role, text), ...]}``, each found by its own comparison of all conversations."""
    plain = {c: tuple((r or "", t or "") for r, t in turns or []) for c, turns in conversations.items()}
    nodes = {turns[:d] for turns in plain.values() for d in range(len(turns) + 1)}
    members = {n: sorted(c for c, turns in plain.items() if turns[:len(n)] == n) for n in nodes}
    children = {n: [m for m in nodes if len(m) == len(n) + 1 and m[:-1] == n] for n in nodes}
    out = []
    for n in nodes:
        below = [m for m in nodes if m[:len(n)] == n]
        out.append((members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]),
                    sum(not children[m] for m in below), sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
                    [c for c in members[n] if plain[c] == n]))
    return sorted(out, key=str)


def trie(spark, conversations, **more):
    frame = spark.createDataFrame([(c, t, 1, "x") for c, t in conversations.items()],
                                  "conv_id long, turns array<struct<role string, text string>>, depth int, node string")
    return sorted(map(tuple, prefix_trie.prefix_trie(frame, **more).collect()), key=str)


@pytest.mark.parametrize("block", [1, 3, 16, 1000])
def test_nodes_match_a_comparison_of_all_conversations(spark, block):
    random.seed(block)  # few texts, so that paths are shared at every depth
    made = {c: [(random.choice(["user", None]), random.choice(["é", "b", None])) for _ in range(random.choice([0, 1, 2, 5]))] for c in range(90)}
    made |= {c: [("user", "same"), ("assistant", "words" * c if c % 7 == 0 else "all over")] for c in range(100, 140)}
    assert trie(spark, made, block=block) == by_hand(made)


def test_odd_conversations(spark):
    made = {5: None, 3: [], -2: [(None, None)] * 40, 9: [("", "")] * 41, 2: [("a", "bc")], 1: [("ab", "c")], 4: [("user", "é" * 200000)], 6: [("user", "é" * 200000)]}
    assert trie(spark, made, block=2) == by_hand(made)
    assert trie(spark, {1: None}) == [(1, 0, None, 1, 0, 1, 0, [1])]
    empty = spark.createDataFrame([(None, [("a", "b")])], "conv_id long, turns array<struct<role string, text string>>")
    assert prefix_trie.prefix_trie(empty).isEmpty()
