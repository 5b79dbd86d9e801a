import re
from collections import Counter

from fieldseal.llm.quality_rules import Rule, judge_quality

SCHEMA = "doc_id int, text string, s string, n_words string"


def reference(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    seen, lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated), failed


def test_statistics_match_brute_force(spark):
    plain = " ".join(f"the{i} word{i}" for i in range(60))
    texts = [None, "", "\n\n \n", "a b c a b c", "x y x y x y x", plain, plain + "\n" + plain, "😀 é\u00a0b # $|<>\n# $|<>\n# $|<>", "one\r\none\r\none", " lead\nlead\n lead"]
    rows = [(i, t, "s", "n") for i, t in enumerate(texts)]
    for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect():
        assert tuple(r)[1:7] == reference(texts[r.doc_id] or ""), texts[r.doc_id]
        assert not (r.kept and r.base_failed)
    assert judge_quality(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rule_table_decides(spark):
    text = " ".join(f"the w{i}" for i in range(60))
    table = spark.createDataFrame([(1, text, "", ""), (1, text, "", "")], SCHEMA)
    assert [r.kept for r in judge_quality(table).collect()] == [True, True]
    assert [r.kept for r in judge_quality(table, rules=(Rule("word_length", low=9.0),)).collect()] == [False, False]
