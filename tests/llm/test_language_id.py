"""Language identification: accuracy on held-out documents, odd texts, and the training steps."""

import os

import numpy as np
from pyspark.sql import functions as F

from stratum.llm.language_id import fit_temperature, identify, ngram_counts, train


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 4 == 0
    model = train(docs.where(~held_out))
    found = docs.where(held_out).select("lang", identify(F.col("text"), model).alias("i")).select("lang", "i.*").collect()
    right = [r.lang == r.language for r in found]
    assert np.mean(right) > 0.97
    assert abs(np.mean([r.score for r in found]) - np.mean(right)) < 0.05
    assert all(0 <= r.score <= 1 for r in found)
    assert 0 < np.count_nonzero(model.weights) < model.weights.size / 2


def test_odd_texts_and_tables(spark):
    labelled = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("x", None)] * 20
    frame = spark.createDataFrame(labelled, "text string, lang string")
    model = train(frame)
    texts = [None, "", "12 $% !", "the dog", "the dog " * 100_000, "ß"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(identify(F.col("t"), model).alias("i")).collect()
    assert [r.i.language for r in rows[:5]] == ["und"] * 3 + ["en"] * 2
    assert [r.i.score for r in rows[:3]] == [0, 0, 0]
    unlearned = train(frame.limit(0))
    assert frame.limit(1).select(identify(F.col("text"), unlearned).alias("i")).first().i.language == "und"
    assert frame.limit(0).select(identify(F.col("text"), model)).collect() == []


def test_texts_in_other_languages_are_not_familiar(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = train(docs)
    others = [
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
        "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
    ]
    frame = spark.createDataFrame([(t,) for t in others], "text string")
    familiar = lambda df: [r[0] for r in df.where("text rlike '[A-z]{3}' or length(text) < 99").select(identify(F.col("text"), model)["familiar"]).collect()]
    assert max(familiar(frame)) < 0.8 < min(familiar(docs))


def test_ngrams_of_long_texts_are_counted_whole():
    text = "abcdefg " * 300_000
    counts = ngram_counts(text)
    assert counts.sum() == 3 * (len(text) + 2) - 3


def test_temperature_softens_scores_that_are_too_sure():
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 4000)
    scores = np.zeros((4000, 2))
    scores[np.arange(4000), np.where(rng.random(4000) < 0.8, labels, 1 - labels)] = 10
    assert 5 < fit_temperature(scores, labels) < 10
