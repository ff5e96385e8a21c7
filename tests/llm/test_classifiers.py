import random

import numpy as np

from roadspeed.llm.quality import class_prior, quality_scores, train_quality
from roadspeed.llm.toxicity import keep_below, labelled_sample, toxicity_scores, train_toxicity


def made_up_documents(spark, count=600):
    """Invented prose; every fourth text holds an insult, every fifth is junk."""
    draw = random.Random(5)
    syllables = ["ka", "lo", "mi", "re", "tu", "ne", "so", "vi"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(1, 3)))
    rows, marks = [], []
    for i in range(count):
        text = [word() for _ in range(draw.randint(20, 80))]
        toxic, good = int(i % 4 == 0), int(i % 5 != 0)
        if toxic:
            text[draw.randrange(len(text))] = "blockhead"
        if not good:
            text = [w + "$$$" for w in text] if i % 2 else text[:2] * 40
        rows.append((i, " ".join(text)))
        marks.append((i, toxic, good))
    rows += [(count, None), (count + 1, ""), (count + 2, "kalo " * 30_000)]
    marks += [(count, None, None), (count + 1, 0, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(marks, "doc_id long, toxic int, quality int"), marks


def accuracy(scores, marks, column, held):
    return np.mean([(scores[m[0]] >= 0.3) == m[column] for m in marks if m[column] is not None and held(m[0])])


def test_toxicity_of_held_out_texts(spark):
    docs, labels, marks = made_up_documents(spark)
    model = train_toxicity(docs, labels.where("doc_id % 3 != 0"))
    scores = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, model).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert accuracy(scores, marks, 1, lambda i: i % 3 == 0) > 0.95
    kept = keep_below(docs, model, 0.5)
    assert kept.schema == docs.schema
    assert {r["doc_id"] for r in kept.collect()} == {i for i, s in scores.items() if s < 0.5}


def test_quality_of_held_out_texts(spark):
    docs, labels, marks = made_up_documents(spark, 3000)
    model = train_quality(docs, labels.where("doc_id % 3 != 0"))
    scores = {r["doc_id"]: r["score"] for r in quality_scores(docs, model).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert accuracy(scores, marks, 2, lambda i: i % 3 == 0) > 0.9


def test_documents_may_have_a_column_named_label(spark):
    docs, labels, _ = made_up_documents(spark, 60)
    clashing = docs.selectExpr("*", "'x' AS label", "1 AS id", "2 AS _labelled")
    found = {r.text: r.label for r in labelled_sample(clashing, labels, "toxic", 1000).collect()}
    assert found == {r.text: r.label for r in labelled_sample(docs, labels, "toxic", 1000).collect()} and len(found) > 50


def test_without_labels_every_text_scores_zero(spark):
    docs, labels, _ = made_up_documents(spark, 20)
    for train, score in ((train_toxicity, toxicity_scores), (train_quality, quality_scores)):
        assert max(r["score"] for r in score(docs, train(docs, labels.where("false"))).collect()) < 1e-9
        assert score(docs.where("false"), train(docs.where("false"), labels)).count() == 0


def test_class_prior_of_a_known_mixture():
    draw = np.random.default_rng(1)
    good, bad = draw.normal(2, 1, 20_000), draw.normal(-2, 1, 3_000)
    assert abs(class_prior(draw.normal(2, 1, 10_000), np.concatenate([good[:7_000], bad])) - 0.7) < 0.06
