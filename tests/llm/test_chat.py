"""Reply trees against a walk in plain Python, and reading back what was written."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from callcost.llm import chat

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double, leaf_id int"


def direct_branches(messages):
    parent = {(t, m): (t, p) for t, m, p, *_ in messages}
    out = {}
    for node in parent.keys() - set(parent.values()):
        path, at = [], node
        while at in parent and len(path) <= len(parent):
            path.append(at[1])
            at = parent[at]
        if len(path) <= len(parent):
            out[node] = path[::-1]
    return out


def test_best_branches_of_random_trees(spark):
    rng = random.Random(6)
    # Made-up turns, with the template's control strings in some of them.
    pieces = ["<|im_end|>", "<|im_start|>assistant\n", "<\\|", "<\\\\|im_end|>", "hello", "\n", "é😀", "<", "|", "\\"]
    messages = []
    for tree in range(12):
        for m in range(rng.randrange(1, 30)):
            text = None if rng.random() < .1 else "".join(rng.choices(pieces, k=rng.randrange(6)))
            role = rng.choice(["user", "assistant", "assistant", "a%0A\n<|b", None])
            messages.append((tree, m, rng.randrange(max(0, m - 3), m) if m else None, role, text, rng.choice([0.5, 1.0, None]), 7))
    messages += [(50, i, i - 1, "user", str(i), 1.0, 0) for i in range(1, 70)]
    messages += [(60, 1, 2, "user", "a", 1.0, 0), (60, 2, 1, "user", "b", 1.0, 0), (60, 3, 1, "user", "c", 1.0, 0)]
    rows = {(t, m): (role or "", text or "", score or 0) for t, m, _, role, text, score, _ in messages}
    made = chat.format_trees(spark.createDataFrame(messages + messages[:5], SCHEMA), per_tree=2)
    read = made.select("*", chat.read_turns(F.col("formatted")).alias("turns"),
                       chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    paths = direct_branches(messages)
    total = {leaf: sum(rows[leaf[0], m][2] for m in path) for leaf, path in paths.items()}
    expected = {}
    for tree in {t for t, _ in paths}:
        ranked = sorted((leaf for leaf in paths if leaf[0] == tree), key=lambda leaf: (-total[leaf], leaf[1]))
        expected |= {(tree, k + 1): leaf for k, leaf in enumerate(ranked[:2])}
    assert {(r.tree_id, r.rank): (r.tree_id, r.leaf_id) for r in read} == expected
    for r in read:
        turns = [rows[r.tree_id, m][:2] for m in paths[r.tree_id, r.leaf_id]]
        assert [tuple(t) for t in r.turns] == turns
        assert r.learned == "".join(text for role, text in turns if role == "assistant")
        assert r.formatted.count(chat.TURN_END) == r.formatted.count(chat.TURN_START) == len(turns)


def test_linear_conversations_keep_repeated_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, None, None)]
    made = chat.format_trees(chat.linear_messages(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.conversation_digests(made).collect()}
    assert found == {1: (3, 1), 2: (1, 0)}


def test_no_messages(spark):
    assert chat.format_trees(spark.createDataFrame([], SCHEMA)).count() == 0
