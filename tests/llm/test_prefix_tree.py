import hashlib
import random

from slidewatch.llm import prefix_tree

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def expected(conversations):
    """``conversations``: id -> list of (role, text)."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=repr)


def found(df):
    return sorted((tuple(r[c] for c in COLUMNS) for r in df.collect()), key=repr)


def test_tree_equals_brute_force_over_one_and_many_shards(spark, monkeypatch):
    rng = random.Random(3)
    conversations = {i: [(rng.choice("ua"), rng.choice(["", "hé", "what?"])) for _ in range(rng.randrange(6))] for i in range(100)}
    conversations |= {i: [("u", "same")] * 9 for i in range(200, 230)}  # one long conversation held many times
    conversations[300] = [("u", "same")] * 40
    rows = [(i, n, None if role == "a" else role, text or None, "x") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    conversations = {i: [("" if role == "a" else role, text) for role, text in turns] for i, turns in conversations.items()}
    schema = "conv_id long, turn long, role string, text string, digest string"
    turns = spark.createDataFrame(rows + [(None, 0, "u", "left out", "x")], schema)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    want = expected(conversations)
    assert found(prefix_tree.prefix_tree(turns, ids)) == want
    monkeypatch.setattr(prefix_tree, "SHARD_CONVERSATIONS", 7)
    assert found(prefix_tree.prefix_tree(turns, ids)) == want


def test_null_turns_come_first_and_long_texts_count_whole(spark):
    long = "é" * 300_000
    rows = [(1, 0, "u", "b"), (1, None, "u", long), (2, 5, "u", long), (2, 6, "u", "b")]
    got = found(prefix_tree.prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert got == expected({1: [("u", long), ("u", "b")], 2: [("u", long), ("u", "b")]})


def test_no_conversations(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
