import numpy as np

import corpus_pipeline
from roadspeed.llm import tables, toxicity
from roadspeed.llm.linear import LinearModel


def test_no_text_that_counts_as_toxic_stays(texts, spark, monkeypatch):
    docs = texts(["one", "two"])
    monkeypatch.setattr(tables, "labels", lambda spark, folder: None)
    for score, kept in ((0.2, 2), (0.31, 0), (0.4, 0), (0.6, 0)):
        model = LinearModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(score / (1 - score))), toxicity.SIZES, True)
        monkeypatch.setattr(toxicity, "train_toxicity", lambda docs, labels, model=model: model)
        assert corpus_pipeline.drop_toxic(spark, docs, "").count() == kept
