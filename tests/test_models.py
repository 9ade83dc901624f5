"""Risk models beat the majority-class baseline on held-out rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopstay import jobs


def auc(rows, label, score):
    """Area under the ROC curve by ranks (ties share their mean rank)."""
    pairs = sorted((r[score], r[label]) for r in rows)
    ranks, i = {}, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    rank_sum = sum(ranks[k] for k, (_, y) in enumerate(pairs) if y == 1)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_cancellation_model_held_out(spark, mid_dir):
    scored = jobs.cancellation_risk_model(spark, mid_dir)
    distinct = spark.read.parquet(f"{mid_dir}/bookings.parquet").distinct().count()
    assert scored.count() == distinct
    test = scored.where(F.col("split") == "test").collect()
    assert len(test) > 100
    accuracy = sum(1 for r in test if r.predicted_canceled == (r.canceled == 1)) / len(test)
    base = max(sum(r.canceled for r in test), len(test) - sum(r.canceled for r in test)) / len(test)
    assert accuracy > base
    assert auc(test, "canceled", "cancel_probability") > 0.7


def test_lapse_model_held_out(spark, large_dir):
    # thousands of held-out shoppers, so the measured AUC is stable to about +-0.01
    scored = jobs.lapse_risk_model(spark, large_dir)
    assert scored.count() == spark.read.parquet(f"{large_dir}/shoppers.parquet").count()
    test = scored.where(F.col("split") == "test").collect()
    assert auc(test, "lapsed_at_cutoff", "cutoff_probability") > 0.6
    assert all(0.0 <= r.lapse_probability <= 1.0 for r in scored.collect())
