"""The chat turns here are made up for the tests."""

from fieldseal.llm.preference_chat import preference_examples

SCHEMA = "conv_id int, turn int, role string, text string, part string"


def test_common_turns_are_rendered_once(spark):
    start = [(1, 0, "user", "hi", ""), (1, 1, "assistant", "hello", ""), (1, 1, "assistant", "hello", ""), (1, 2, "user", "more", "")]
    chosen = start + [(1, 3, "assistant", "good", ""), (2, 0, "user", None, ""), (3, 0, "user", "alone", ""), (None, None, None, None, None)]
    rejected = start + [(1, 3, "assistant", "bad", ""), (1, 4, "user", "more", ""), (2, 0, "user", "", "")]
    rows = preference_examples(spark.createDataFrame(chosen, SCHEMA), spark.createDataFrame(rejected, SCHEMA)).collect()
    found = {(r.conv_id, r.part, r.turn): (r.rendered, r.rendered[r.loss_start : r.loss_end]) for r in rows}
    turn = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>\n"
    assert len(rows) == len(found)
    assert found == {
        (1, "prompt", 0): (turn("user", "hi"), ""),
        (1, "prompt", 1): (turn("assistant", "hello"), ""),
        (1, "prompt", 2): (turn("user", "more"), ""),
        (1, "chosen", 3): (turn("assistant", "good"), "good<|im_end|>\n"),
        (1, "rejected", 3): (turn("assistant", "bad"), "bad<|im_end|>\n"),
        (1, "rejected", 4): (turn("user", "more"), ""),
        (2, "prompt", 0): (turn("user", ""), ""),
        (3, "chosen", 0): (turn("user", "alone"), ""),
        (None, "chosen", None): (turn("", ""), ""),
    }


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert preference_examples(none, none).collect() == []
