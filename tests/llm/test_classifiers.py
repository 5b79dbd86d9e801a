import random

import numpy as np
import pandas as pd
import pytest

from fieldseal.llm import language_id, quality_classifier

DOCUMENTS = "doc_id int, text string, lang string, score string, language string"


def made_up_text(r: random.Random, letters: str, words: int) -> str:
    return " ".join("".join(r.choices(letters, k=r.randrange(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str, str]]:
    """Two invented languages that share half of their letters."""
    r = random.Random(4)
    return [(i, made_up_text(r, "abcdefgh" if i % 2 else "efghijkl", r.randrange(5, 60)), "xa" if i % 2 else "xb") for i in range(400)]


def test_language_is_learned_from_text(spark, texts):
    documents = spark.createDataFrame([(*t, None, None) for t in texts], DOCUMENTS)
    model = language_id.fit(documents.where("doc_id < 300"), per_language=100)
    assert model.languages == ["xa", "xb"]
    named = language_id.identify_languages(documents.where("doc_id >= 300"), model).collect()
    assert sum(r.language.name == r.lang for r in named) >= 97
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", None, None, None), (3, "12 34 !", None, None, None)], DOCUMENTS)
    assert [tuple(r.language) for r in language_id.identify_languages(odd, model).collect()] == [("und", 0.0)] * 3
    assert language_id.identify_languages(odd.limit(0), model).collect() == []
    nothing = language_id.fit(odd)
    assert {r.language.name for r in language_id.identify_languages(documents.limit(3), nothing).collect()} == {"und"}


def test_quality_is_learned_from_text(spark, texts):
    documents = spark.createDataFrame([(*t, None, None) for t in texts], DOCUMENTS)
    labels = spark.createDataFrame([(i, i % 2) for i, _, _ in texts if i < 300] + [(None, 1), (5, None)], "doc_id int, quality int")
    model = quality_classifier.fit(documents, labels)
    scores = model.scores(pd.Series([t for _, t, _ in texts[300:]] + [None, ""]))
    assert ((scores >= 0) & (scores <= 1)).all()
    assert sum((s >= 0.5) == (i % 2 == 1) for s, (i, _, _) in zip(scores, texts[300:])) >= 97
    untrained = quality_classifier.fit(documents, labels.limit(0))
    assert ((untrained.scores(pd.Series(["some text"])) >= 0)).all()


def test_quality_does_not_depend_on_neighbours():
    weights = np.random.default_rng(5).normal(0, 9, quality_classifier.BUCKETS)
    model = quality_classifier.QualityModel(weights, 0.1)
    texts = ["one two", "two", "", None, "two two", " ", "a", "a b", "b"]
    alone = [model.scores(pd.Series([t]))[0] for t in texts]
    assert np.allclose(model.scores(pd.Series(texts)), alone)
    assert np.allclose(model.scores(pd.Series(texts[::-1])), alone[::-1])


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = quality_classifier.quality_scores(spark, tables).where("held_out").join(labels, "doc_id").where("quality IS NOT NULL").toPandas()
    ranks = scored["score"].rank()
    good = scored["quality"] == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.9


def test_texts_without_a_letter_have_no_language(spark):
    """Fractions and superscripts are numbers, not letters."""
    model = language_id.train([b"one and two", b"eins und zwei"], ["en", "de"])
    rows = spark.createDataFrame([(t,) for t in ("\u00bd \u00b2 12_", "", None, "\u00e9")], "text string")
    assert [r.language.name == "und" for r in language_id.identify_languages(rows, model).collect()] == [True, True, True, False]
