from collections import defaultdict

from fieldseal.llm.source_mixing import with_copies, write_out_copies

SCHEMA = "doc_id int, text string, source string, size string, mix int"


def expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / rest for s in names}
        over = {s for s in names if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def test_sources_meet_their_targets(spark):
    rows = []
    for number, (source, documents) in enumerate({"a": 20, "b": 900, "é": 300, None: 200, "Z": 400}.items()):
        rows += [(1000 * number + i, "word " * (1 + i % 40), source, "x", 0) for i in range(documents)]
    rows += [(9000, None, "a", "x", 0), (9001, "", None, "x", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    mixed = with_copies(table).collect()
    assert len(mixed) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert 0 <= r.mix.copies <= 3 and r.mix.size == len((r.text or "").split())
        sizes[r.source] += r.mix.size
        taken[r.source] += r.mix.size * r.mix.copies
        target[r.source] = r.mix.target
    for source, wanted in expected_targets(sizes).items():
        assert abs(target[source] - wanted) < 1e-6 * wanted
        assert abs(taken[source] - wanted) <= 40
    again = {r.doc_id: r.mix.copies for r in with_copies(table.repartition(7)).collect()}
    assert again == {r.doc_id: r.mix.copies for r in mixed}
    assert write_out_copies(spark, table, "").count() == sum(again.values())


def test_texts_without_words_and_empty_tables(spark):
    rows = [(1, None, None, None, None), (2, "", "a", None, None)]
    assert [r.mix.size for r in with_copies(spark.createDataFrame(rows, SCHEMA)).collect()] == [0, 0]
    assert with_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_columns_called_like_the_new_ones_are_kept(spark):
    table = spark.createDataFrame([(1, "some words", "a", "mine", 7)], "doc_id int, text string, source string, copy string, Mix int")
    written = write_out_copies(spark, table, "")
    assert written.columns == [*table.columns, "copy_"]
    assert [tuple(r) for r in written.collect()] == [(1, "some words", "a", "mine", 7, 1)]
