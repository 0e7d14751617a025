import random

from pyspark.sql import functions as F

from deskpulse.llm.chat_snapshots import format_conversations

TURNS = "conv_id long, turn long, role string, text string"


def longest(conversations):
    """Conversations that start no longer one, the smallest id standing for copies."""
    kept = {}
    for conv, said in sorted(conversations.items()):
        if not any(len(o) > len(said) and o[: len(said)] == said for o in conversations.values()):
            kept.setdefault(tuple(said), [conv, 0])[1] += 1
    return {conv: (len(said), n, said) for said, (conv, n) in kept.items()}


def test_snapshots_and_copies_are_left_out(spark):
    # Made-up logs: every conversation is saved at random lengths, some twice.
    pick = random.Random(4)
    conversations = {}
    for i in range(60):
        said = [(("user", "assistant")[t % 2], f"{pick.choice('ab')}{t}") for t in range(pick.randint(1, 7))]
        conversations[i] = said
        conversations[100 + i] = said[: pick.randint(1, len(said))]
    rows = [(conv, t, *turn) for conv, said in conversations.items() for t, turn in enumerate(said)]
    pick.shuffle(rows)
    got = format_conversations(spark.createDataFrame(rows, TURNS)).collect()
    expected = longest(conversations)
    assert {r.conv_id: (r.n_turns, r.copies) for r in got} == {c: e[:2] for c, e in expected.items()}
    for r in got:
        said = expected[r.conv_id][2]
        assert r.chat == "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in said)


def test_odd_turns(spark):
    rows = [
        (1, 0, "user", None), (2, 0, "user", ""), (2, 1, None, "x"), (2, 1, None, "x"), (None, 0, "user", "lost"),
        (3, None, "user", "no number"), (4, 0, "user", "a<|im_end|>b"), (5, 1, "user", "tie 1"), (5, 1, "user", "tie 2"),
    ]
    turns = spark.createDataFrame(rows, TURNS).withColumns({"said11": F.lit(1), "chat": F.lit(2)})
    got = {r.conv_id: (r.n_turns, r.chat) for r in format_conversations(turns).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[2] == (2, "<|im_start|>user\n<|im_end|>\n<|im_start|>\nx<|im_end|>\n")
    assert got[4][1].count("<|im_end|>") == 1
    assert got[5][0] == 2 and "tie 1" in got[5][1] and "tie 2" in got[5][1]
    assert format_conversations(turns.limit(0)).count() == 0


def test_only_built_in_functions_run(spark):
    plan = format_conversations(spark.createDataFrame([(1, 0, "user", "a")], TURNS))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
