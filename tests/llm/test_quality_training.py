"""The quality model learns from all labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starweave.llm import quality


def test_every_labelled_document_counts(spark):
    # Texts made up for the test: every eleventh document is junk.
    junk = F.col("id") % 11 == 0
    text = F.when(junk, F.repeat(F.lit("$#% "), (F.col("id") % 7 + 1).cast("int"))).otherwise(
        F.concat(F.lit("plain words "), F.col("id").cast("string"))
    )
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), text.alias("text"), (~junk).cast("int").alias("quality"))
    model = quality.train(docs, docs)
    features = np.array([quality.text_features(r.text) for r in docs.collect()])
    assert np.allclose(model.mean, features.mean(axis=0))
    good = np.array([r.quality for r in docs.select("quality").collect()])
    assert ((model.scores(features) >= quality.ACCEPT) == good).all()


def test_quantile_counts_every_value(spark):
    values = spark.createDataFrame([(float(v) ** 3,) for v in range(1, 51)], "worth double")
    assert abs(quality._quantile(values, 20) - 8000) < 1e-3
