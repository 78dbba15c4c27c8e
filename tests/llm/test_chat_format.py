from pyspark.sql import functions as F

from jamtrail.llm.chat_format import format_conversations, read_turns, trained_text

#: Conversations made up for the test; some texts imitate the markup.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "[\\INST] [\\\\/INST] <\\/s>"),
    (2, 1, "assistant", None), (2, 0, None, "[NEXT]"), (2, 2, "as[/INST]sistant", "<"), (2, 3, "assistant", "<"), (2, 4, "assistant", "\\/s>"),
    (3, 0, "user", "same"), (3, 0, "user", "same"), (3, None, "system", ""), (None, 0, "user", "long " * 50_000), (4, 5, "assistant", "$1 \\ $"),
]


def test_formatted_conversations_read_back(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, turns string")
    out = format_conversations(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("parts")).alias("trained"))
    rows = {r.conv_id: r for r in out.collect()}
    expected = {}
    for conv_id, turn, role, text in sorted(TURNS, key=lambda t: (str(t[0]), -1 if t[1] is None else t[1], t[2] or "", t[3] or "")):
        expected.setdefault(conv_id, []).append((role or "", text or ""))
    assert {k: [tuple(t) for t in r.turns] for k, r in rows.items()} == expected
    assert {k: r.trained for k, r in rows.items()} == {k: "".join(t for role, t in own if role == "assistant") for k, own in expected.items()}
    assert rows[4].formatted == "<s>[INST]assistant[/INST]$1 \\ $</s>"
    assert format_conversations(turns.limit(0)).count() == 0
