"""Chat formatting: exact round trips of texts made up to look like control strings."""

import hashlib
import random

from pyspark.sql import functions as F

from tabprep.llm import chat


def test_round_trip_of_control_like_texts(spark):
    rng = random.Random(2)
    units = ["<", "|", "\\", "end", "|>", "<|end|>", "<|turn|>", "<|text|>", "<\\|", "é", "\n", " ", "𝛼", "$1", "body", "text"]
    made = lambda: "".join(rng.choices(units, k=rng.randint(0, 9)))
    rows = [(c, t, rng.choice(["user", "assistant", made()]), made()) for c in range(300) for t in range(rng.randint(1, 5))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_chats(df.withColumn("parts", chat.text_parts(F.col("text"))))
    got = {r.conv_id: r for r in formatted.withColumn("turns", chat.read_turns(F.col("formatted"))).withColumn("learned", chat.learned_texts(F.col("formatted"), F.col("loss_spans"))).collect()}
    digests = {r.conv_id: r for r in chat.chat_report(df).collect()}
    for c in range(300):
        mine = [r for r in rows if r[0] == c]
        assert [(t.role, t.text) for t in got[c].turns] == [(r[2], r[3]) for r in mine]
        assert got[c].learned == [r[3] for r in mine if r[2] == "assistant"]
        assert digests[c].turns_sha256 == hashlib.sha256("".join(f"{r[2]}\n{r[3]}\n" for r in mine).encode()).hexdigest()
        assert digests[c].formatted_chars == len(got[c].formatted)


def test_parts_become_numbered_placeholders(spark):
    one = [("text", "see <|end|>", None, None), ("image", None, "a.png", 2), ("text", "|and", None, None)]
    two = [("audio", None, "b.wav", 3), ("image", None, "c.png", None), ("other", None, "d", 1)]
    df = spark.createDataFrame([(1, 1, "assistant", two, 5), (1, 0, "user", one, 5)], f"conv_id long, turn long, role string, parts {chat.PARTS}, formatted int")
    got = chat.format_chats(df).first()
    assert got.formatted == "<|turn|>user<|body|>see <\\|end|><|image:1|><|text|>|and<|end|><|turn|>assistant<|body|><|audio:2|><|image:3|><|document:4|><|end|>"
    assert [tuple(a) for a in got.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 75), ("image", "c.png", 256), ("document", "d", 512)]


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, None, None, None), (1, 0, "user", None), (1, 0, "user", None), (2, 0, "assistant", "x" * 300000)], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.chat_report(df).collect()}
    assert got == {None: (1, 0), 1: (2, 0), 2: (1, 300000)}
    assert chat.chat_report(df.limit(0)).count() == 0
