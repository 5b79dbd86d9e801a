import random
import re
from collections import Counter

from fieldseal.llm.benchmark_overlap import drop_contaminated, find_benchmark_items

DOCUMENTS = "doc_id int, text string, item_id string, hashes string"


def shingles(text: str | None) -> list[tuple]:
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)] or ([tuple(words)] if words else [])


def similarity(text: str | None, item: str | None) -> float:
    wanted, found = Counter(shingles(item)), shingles(text)
    size, best = sum(wanted.values()), 0.0
    for start in range(len(found) if wanted else 0):
        window = Counter(found[start : start + size])
        best = max(best, sum((window & wanted).values()) / sum((window | wanted).values()))
    return best


def test_items_are_found_within_longer_texts(spark):
    r = random.Random(3)
    words = lambda n: [f"w{r.randrange(5000)}" for _ in range(n)]
    items = [words(60) for _ in range(6)]
    edited = items[1][:30] + ["new"] + items[1][31:]
    torn = [w if i % 6 else "new" for i, w in enumerate(items[2])]
    texts = [words(200) + items[0] + words(200), words(9) + edited + words(9), words(20) + torn, items[3], items[4][:40], words(300), [], None, items[0] * 3]
    texts = [None if t is None else " ".join(t) for t in texts]
    benchmark = [(i, " ".join(t).upper() + ".") for i, t in enumerate(items)] + [(6, None), (7, ""), (0, " ".join(items[0]).upper() + ".")]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    found = find_benchmark_items(spark.createDataFrame(rows + rows[:1], DOCUMENTS), spark.createDataFrame(benchmark, "item_id int, text string"))
    expected = {(i, k) for i, t in enumerate(texts) for k, item in benchmark if similarity(t, item) >= 0.8}
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == sorted(expected)
    assert {(0, 0), (1, 1), (3, 3)} <= expected


def test_many_items_with_common_wording(spark):
    """10,000 items begin alike; 60 passages, some with one word changed, lie in other texts."""
    r = random.Random(4)
    opening = "which of the following statements about the text above is true"
    items = [f"{opening} " + " ".join(f"w{r.randrange(3000)}" for _ in range(60)) for _ in range(10_000)]
    planted, texts = {}, [f"{opening} and nothing else" for _ in range(300)]
    for number in range(60):
        item = r.randrange(len(items))
        passage = items[item].split()
        if number % 2:
            passage[r.randrange(len(passage))] = "changed"
        planted[len(texts)] = item
        texts.append(" ".join(["before"] * 7 + passage + [f"after{i}" for i in range(30)]))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = find_benchmark_items(documents, spark.createDataFrame(list(enumerate(items)), "item_id int, text string"))
    assert {r.doc_id: r.item_id for r in found.collect()} == planted


def test_only_rows_that_hold_an_item_are_dropped(spark, tmp_path):
    item = " ".join(f"w{i}" for i in range(40))
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"before {item} after"), (None, "clean one"), (None, None), (4, item), (4, "clean two"), (4, item), (5, "clean two")]
    documents = spark.createDataFrame([(*r, "x", "y") for r in rows], DOCUMENTS)
    kept = drop_contaminated(spark, documents, str(tmp_path))
    assert kept.columns == documents.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in kept.collect()) == [("4", "clean two"), ("5", "clean two"), ("None", "None"), ("None", "clean one")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    items = spark.createDataFrame([(1, "some words to look for")], "item_id int, text string")
    assert find_benchmark_items(none, items).collect() == []
    assert find_benchmark_items(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect() == []
