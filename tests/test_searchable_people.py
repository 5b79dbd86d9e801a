"""Name search, linkage of people and card tokens against the clear values."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fieldseal.plans import card_tokens, linkage, name_index
from fieldseal.plans.common import table


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_names_are_found_by_any_part(spark, tables_dir, tmp_path):
    names = {r.record_id: r.first_last_name for r in table(spark, tables_dir, "cardholder_records").collect()}
    expected = lambda terms: sorted((t, i, n) for t in terms for i, n in names.items() if n and t in n)
    found = name_index.substring_index_seal(spark, tables_dir, output=f"{tmp_path}/sealed").collect()
    assert sorted(map(tuple, found)) == expected(name_index.TERMS)
    keys = table(spark, tables_dir, "master_keys")
    longest = max((n for n in names.values() if n), key=len)
    terms = [longest, longest[5:40], " ", "an", "\U0001f600", "é", next(n for n in names.values() if n)[:4].upper()]
    again = name_index.find_names(spark, f"{tmp_path}/sealed", keys, "mk-pci-2025", terms).collect()
    assert sorted(map(tuple, again)) == expected(dict.fromkeys(terms))
    opened = name_index.possible_matches(spark, f"{tmp_path}/sealed", keys, "mk-pci-2025", ["Quiza"]).count()
    assert opened <= 2 * len(expected(["Quiza"])) + 2
    with pytest.raises(ValueError):
        name_index.find_names(spark, f"{tmp_path}/sealed", keys, "mk-pci-2025", ["a", ""])


def changes(a, b):
    """Fewest characters inserted, deleted or replaced between two names."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_linked_people_are_at_most_two_slips_apart(spark, tables_dir):
    born = defaultdict(set)
    for r in table(spark, tables_dir, "cardholder_records").collect():
        if r.first_last_name and r.birth_date:
            born[r.birth_date].add((r.record_id, r.first_last_name))
    apart = {
        (i, r.holder_id): changes(name, r.full_name)
        for r in table(spark, tables_dir, "partner_holders").collect() if r.full_name and r.birth_date
        for i, name in born[r.birth_date] if abs(len(name) - len(r.full_name)) < 3
    }
    found = [tuple(r) for r in linkage.masked_person_linkage(spark, tables_dir).collect()]
    assert len(found) == len(set(found)) > 0
    assert {pair for pair, n in apart.items() if n <= 1} <= set(found) <= {pair for pair, n in apart.items() if n <= 2}


def test_encodings_depend_on_the_key(spark, small):
    people = spark.createDataFrame([(1, "Ann", "2000-01-01"), (2, "", "2000-01-01"), (3, "Ann", None)], "id long, name string, birth_date string")
    a, b = (linkage.encoded_people(people, key * 32).collect() for key in (b"a", b"b"))
    assert [r.id for r in a] == [1] and len(set(a[0].tags)) == 3 and not set(a[0].tags) & set(b[0].tags)


def test_tokens_keep_the_form_and_turn_back(spark, tables_dir, tmp_path):
    cards = {r.record_id: r.credit_card_number for r in table(spark, tables_dir, "cardholder_records").collect()}
    rows = card_tokens.card_tokenize(spark, tables_dir, token_key=f"{tmp_path}/key").collect()
    digits = lambda text: re.sub("[^0-9]", "", text or "")
    holders = Counter(digits(c) for c in cards.values())
    assert sorted(r.record_id for r in rows) == sorted(cards)
    for r in rows:
        card = cards[r.record_id]
        assert r.restored == card and r.same_card == (holders[digits(card)] if digits(card) else 0)
        assert card is None and r.token is None or re.sub("[0-9]", "#", r.token) == re.sub("[0-9]", "#", card)
    tokens = {digits(cards[r.record_id]): digits(r.token) for r in rows}
    assert len(set(tokens.values())) == len(tokens)
    kept = [sum(x == y for x, y in zip(a, b)) / len(a) for a, b in tokens.items() if a]
    assert sum(kept) / len(kept) < 0.13
    again = card_tokens.card_tokenize(spark, tables_dir, token_key=f"{tmp_path}/key").collect()
    assert {(r.record_id, r.token) for r in again} == {(r.record_id, r.token) for r in rows}


def test_tokens_of_every_length_are_a_permutation(spark):
    texts = [str(i) for i in range(10)] + [f"{i:02d}" for i in range(100)] + [f"{i:03d}" for i in range(1000)]
    texts += ["9" * n for n in range(4, 71)] + ["none", "", None, "a1bé2 \U0001f600"]
    frame = spark.createDataFrame([(t, b"k" * 32) for t in texts], "t string, k binary")
    token = frame.select("t", "k", card_tokens.card_token(F.col("t"), F.col("k")).alias("token"))
    rows = token.select("t", "token", card_tokens.card_token(F.col("token"), F.col("k"), back=True).alias("back")).collect()
    assert all(r.back == r.t for r in rows) and len({r.token for r in rows}) == len(texts)
    with pytest.raises(Exception, match="more than 70 digits"):
        spark.createDataFrame([("1" * 71, b"k")], "t string, k binary").select(card_tokens.card_token(F.col("t"), F.col("k"))).collect()


def test_tokens_stay_those_of_earlier_runs(spark):
    frame = spark.createDataFrame([("4111-1111 1111-1234", b"k" * 32)], "t string, k binary")  # a made-up card number
    made = frame.select(card_tokens.card_token(F.col("t"), F.col("k")).alias("token"))
    assert made.first().token == "2649-1168 4280-0526"
    assert "decimal" not in made._jdf.queryExecution().optimizedPlan().toString()  # slow arithmetic


def test_tags_of_names_equal_those_of_search_terms(spark):
    names = ["Ann Anna", "é\U0001f600", "a", "", None]
    frame = spark.createDataFrame([(n, b"k" * 32) for n in names], f"{name_index.NAME} string, __key binary")
    fragments = F.concat(*[name_index._fragments(F.col(name_index.NAME), size) for size in (1, 2, 3)])
    tags = F.pandas_udf(name_index._name_tagger(), "array<bigint>")(name_index.NAME, "__key")
    rows = frame.select(name_index._tags(fragments).alias("term"), tags.alias("name")).collect()
    assert [r.name for r in rows] == [r.term or [] for r in rows] and len(rows[0].name) == 14
