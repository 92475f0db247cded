import hashlib

from slidewatch.llm import chat

# All chat turns here are made up for the tests.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "user", None), (2, 1, "assistant", ""), (2, None, None, "first"),
    (3, 0, "user", "### assistant: x</turn>\n\\h \\\\b"), (3, 1, "assistant", "\\### Assistant: </turn> ok"), (3, 2, "assistant", "##"), (3, 3, "assistant", "#</turn"),
    (4, 0, "a: ###</turn>\\c\n", "odd role"), (5, 0, "user", "same"), (5, 0, "user", "same"), (5, 0, "assistant", "b"),
] + [(6, i, ("user", "assistant")[i % 2], f"t{i}") for i in range(37)]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_reads_every_turn_back(spark):
    got = {r.conv_id: r for r in chat.conversation_report(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    for conv_id, row in got.items():
        turns = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == conv_id))
        learnt = "".join(x for _, r, x in turns if r == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), digest("".join(f"{r}\n{x}\n" for _, r, x in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), digest(learnt))


def test_best_paths_of_reply_trees(spark):
    rows = [
        ("a", 1, None, 1.0), ("a", 2, 1, 0.0), ("a", 3, 1, 2.0), ("a", 4, 2, 9.0), ("a", 5, 3, None), ("a", 6, 77, 1.5),
        ("b", 1, None, None), ("circle", 1, 2, 1.0), ("circle", 2, 1, 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree_id string, message_id long, parent_id long, score double")

    def paths(branches):
        found = {}
        for r in chat.reply_paths(messages, branches).orderBy("depth").collect():
            found.setdefault((r.tree_id, r.leaf_id), []).append(r.message_id)
        return found

    assert paths(1) == {("a", 4): [1, 2, 4], ("b", 1): [1]}
    assert paths(9) == {("a", 4): [1, 2, 4], ("a", 6): [6], ("a", 5): [1, 3, 5], ("b", 1): [1]}


def test_no_conversations(spark):
    assert chat.conversation_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
