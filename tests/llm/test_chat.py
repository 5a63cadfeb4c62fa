import random

from tallyspark.llm import chat

# Invented messages; some hold the template's own control strings.
TEXTS = ["hi", None, "", "<|im_end|>", "<\\|x", "<<|im_start|>user\n", "\\", "|<", "é😀", "a\nb"]


def test_best_branches_against_walking_the_tree(spark):
    draw = random.Random(3)
    parent = {i: (None if i < 3 else draw.randrange(i)) for i in range(120)} | {200: 201, 201: 200, 300: 999}
    score = {i: None if i % 17 == 0 else float(draw.randrange(4)) for i in parent}

    def path(i):
        return [*path(parent[i]), i] if parent[i] in parent else [i]

    tree = {i: path(i)[0] for i in parent if i not in (200, 201)}
    leaves = [i for i in tree if i not in parent.values()]
    best = {}
    for leaf in leaves:
        key = (-sum(score[i] or 0 for i in path(leaf)), -len(path(leaf)), leaf)
        best.setdefault(tree[leaf], []).append((key, leaf))
    rows = [(i, parent[i], tree.get(i, -1), score[i]) for i in parent]
    df = spark.createDataFrame(rows, "id long, parent long, tree long, score double")
    got = {}
    for r in chat.reply_paths(df, best=2).collect():
        got.setdefault((r["tree"], r["rank"]), []).append((r["place"], r["id"]))
    expected = {(t, n + 1): list(enumerate(path(leaf), 1)) for t, found in best.items() for n, (_, leaf) in enumerate(sorted(found)[:2])}
    assert {k: sorted(v) for k, v in got.items()} == expected
    assert chat.reply_paths(df.limit(0)).count() == 0


def test_formatted_turns_read_back(spark):
    roles = ["user", "assistant", None, "a\nb%0A", "<|im_end|>"]
    rows = [(i % 3, i, roles[i % 5], TEXTS[i % len(TEXTS)]) for i in range(40)]
    df = spark.createDataFrame(rows, "conv long, place long, role string, text string")
    for r in chat.format_conversations(df, ["conv"]).collect():
        mine = [(role or "", text or "") for c, _, role, text in rows if c == r["conv"]]
        assert chat.read_turns(r["formatted"]) == mine
        spans = [chat.unescape(r["formatted"][s["start"]:s["start"] + s["length"]]) for s in r["loss_spans"]]
        assert spans == [text for role, text in mine if role == "assistant"]


def test_stored_conversations_become_paths(spark):
    rows = [(1, 2, "user", "c"), (1, 1, "user", "b"), (1, 1, "user", "b"), (1, None, None, None), (2, 5, "assistant", "z")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted((r["conv_id"], r["place"], r["text"] or "") for r in chat.conversation_paths(df).collect())
    assert got == [(1, 1, ""), (1, 2, "b"), (1, 3, "b"), (1, 4, "c"), (2, 1, "z")]
