import random
from collections import defaultdict

from pyspark.sql import functions as F

from emporium.llm import chat

TURNS = "conv_id long, turn long, role string, text string"
EVENTS = "conv_id long, seq long, message long, kind string, role string, text string"


def formatted(turns):
    return chat.render(chat.fold_events(chat.turns_as_messages(turns))).withColumn("turns", chat.parse(F.col("formatted")))


def test_turns_and_trained_text_survive_any_control_strings(spark):
    # Made-up turns that try to end or open turns early.
    rng = random.Random(4)
    bits = ["</s>", "<s>", "[INST]", "[/INST]", "[ROLE 41]", "[/ROLE]", "<", "[", "/s>", "/INST]", chat.MARK, "é\n", " ok ", "$1\\", ""]
    roles = ["user", "assistant", "system", "tool ]", None]
    rows = [(c, t, rng.choice(roles), "".join(rng.choice(bits) for _ in range(rng.randrange(9))) or None) for c in range(60) for t in range(rng.randrange(1, 7))]
    rows += [(None, 0, "user", "no id"), (None, None, None, None), (99, 0, "user", "twice"), (99, 0, "user", "twice")]
    want = defaultdict(list)
    for conv, turn, role, text in rows:
        want[conv].append((turn is not None, turn or 0, role or "", text or ""))
    got = {r["conv_id"]: r for r in formatted(spark.createDataFrame(rows, TURNS)).collect()}
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        turns = [t[2:] for t in sorted(turns)]
        assert [(t["role"], t["text"]) for t in got[conv]["turns"]] == turns
        assert "".join(p["text"] for p in got[conv]["pieces"]) == got[conv]["formatted"]
        assert sum(p["loss"] for p in got[conv]["pieces"]) == sum(role == "assistant" for role, _ in turns)


def test_escaping_changes_only_control_strings(spark):
    texts = ["plain <b> [1] text", "</s>", f"<{chat.MARK}/s>", "<INST]", "[s>", f"<{chat.MARK}INST]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escape(F.col("t")).alias("e")).withColumn("u", chat.unescape(F.col("e")))
    got = {r["t"]: r for r in rows.collect()}
    assert all(r["u"] == t for t, r in got.items())
    assert {t for t, r in got.items() if r["e"] != t} == {"</s>", f"<{chat.MARK}/s>"}


def test_long_conversations_keep_their_order(spark):
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"text {t}") for t in range(3 * chat.PART + 5)]
    random.Random(5).shuffle(rows)
    turns = formatted(spark.createDataFrame(rows, TURNS)).head()["turns"]
    assert [t["text"] for t in turns] == [f"text {t}" for t in range(len(rows))]


def test_events_fold_into_final_messages(spark):
    # A made-up log: a streamed answer, an edited question, an answer begun anew.
    log = [
        (1, 1, 0, "message", "user", "helo"),
        (1, 2, 1, "delta", "assistant", "First "),
        (1, 3, 1, "delta", "assistant", "answer"),
        (1, 4, 2, "message", "user", "gone after the new answer"),
        (1, 5, 0, "edit", None, "hello"),
        (1, 6, 1, "regenerate", "assistant", None),
        (1, 7, 1, "delta", "assistant", "Second "),
        (1, 8, 1, "delta", "assistant", "answer"),
        (1, 9, 3, None, "user", "thanks"),
    ]
    messages = chat.fold_events(spark.createDataFrame(log, EVENTS)).orderBy("message").collect()
    assert [tuple(m)[1:] for m in messages] == [(0, "user", "hello"), (1, "assistant", "Second answer"), (3, "user", "thanks")]


def test_empty_log(spark):
    assert formatted(spark.createDataFrame([], TURNS)).collect() == []
