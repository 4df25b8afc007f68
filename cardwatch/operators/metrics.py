"""Evaluation of predictions against the fraud label.

All metrics are aggregations that Spark computes partially in every task; the
driver only ever receives a handful of numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.features import clean_amount
from cardwatch.operators.ordering import running_totals


def confusion_matrix(df: DataFrame, label: str = "is_fraud", prediction: str = "prediction") -> DataFrame:
    """One row per label value: `pred_0` and `pred_1` counts, both always present, empty cells 0.

    Conditional counts replace a pivot, so no job is needed to discover the classes.
    """
    p = F.col(prediction)
    return df.groupBy(label).agg(
        F.count_if(p == 0).alias("pred_0"),
        F.count_if(p == 1).alias("pred_1"),
    )


def _count_where(condition: Column, weight: str | None) -> Column:
    """Rows for which `condition` holds; with a `weight`, each row stands for so many."""
    if weight is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(weight))).cast("bigint"), F.lit(0))


def confusion_counts(
    df: DataFrame, label: str = "is_fraud", prediction: str = "prediction", weight: str | None = None
) -> DataFrame:
    """One row: rows, positives, tn, fp, fn, tp. With a `weight`, each row stands for so many."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        _count_where(F.lit(True), weight).alias("test_rows"),
        _count_where(y == 1, weight).alias("test_frauds"),
        _count_where((y == 0) & (p == 0), weight).alias("tn"),
        _count_where((y == 0) & (p == 1), weight).alias("fp"),
        _count_where((y == 1) & (p == 0), weight).alias("fn"),
        _count_where((y == 1) & (p == 1), weight).alias("tp"),
    )


def accuracy(df: DataFrame, label: str = "is_fraud", prediction: str = "prediction") -> DataFrame:
    """One row: rows, correct predictions and their share (null for no rows)."""
    out = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(prediction) == F.col(label)).alias("correct"),
    )
    return out.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double")))


def classification_report(df: DataFrame, label: str = "is_fraud", prediction: str = "prediction") -> DataFrame:
    """Per class 0 and 1: support, predicted, precision, recall and F1; empty ratios are null."""
    y, p = F.col(label), F.col(prediction)
    counts = df.agg(*[
        agg
        for c in (0, 1)
        for agg in (
            F.count_if(y == c).alias(f"support_{c}"),
            F.count_if(p == c).alias(f"predicted_{c}"),
            F.count_if((y == c) & (p == c)).alias(f"hits_{c}"),
        )
    ])
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("class"),
            F.col(f"support_{c}").alias("support"),
            F.col(f"predicted_{c}").alias("predicted"),
            F.col(f"hits_{c}").alias("hits"),
        )
        for c in (0, 1)
    ]))
    per_class = counts.select(rows.alias("r")).select("r.*")
    precision = F.try_divide(F.col("hits").cast("double"), F.col("predicted").cast("double"))
    recall = F.try_divide(F.col("hits").cast("double"), F.col("support").cast("double"))
    out = per_class.withColumns({"precision": precision, "recall": recall})
    f1 = (
        F.when(F.col("precision").isNull() | F.col("recall").isNull(), F.lit(None).cast("double"))
        .when((F.col("precision") == 0) & (F.col("recall") == 0), F.lit(0.0))
        .otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    )
    return out.withColumn("f1", f1).select("class", "support", "predicted", "precision", "recall", "f1")


def auc_roc(
    df: DataFrame, label: str = "is_fraud", score: Column | str = "score", weight: str | None = None
) -> DataFrame:
    """One row: positives, negatives and the exact area under the ROC curve, ties counting half.

    AUC is the share of (positive, negative) pairs ranked correctly. Rows are
    first collapsed to one per distinct score (a partial aggregation, so repeated
    scores never pile up in one task); `running_totals` then gives, for each
    score, the negatives with a lower score. Sums are exact decimals, so the
    result does not depend on row order or partitioning. With a `weight`, each
    row stands for so many.
    """
    s = F.col(score) if isinstance(score, str) else score
    scored = df.select(clean_amount(s.cast("double")).alias("s"), F.col(label).alias("y"), *([weight] if weight else [])).where(F.col("s").isNotNull())
    per_score = scored.groupBy("s").agg(
        _count_where(F.col("y") == 1, weight).alias("pos"), _count_where(F.col("y") == 0, weight).alias("neg")
    )
    ranked = running_totals(per_score, [F.col("s").asc()], ["neg"])
    wide = "decimal(38,0)"
    # Twice the pair count, as integers: correctly ranked pairs count 2, ties 1.
    pairs2 = (
        F.col("pos").cast(wide) * F.col("neg_before").cast(wide) * F.lit(2).cast(wide)
        + F.col("pos").cast(wide) * F.col("neg").cast(wide)
    )
    totals = ranked.agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(pairs2).alias("_pairs2"),
    )
    denom = F.col("positives").cast("double") * F.col("negatives").cast("double") * 2.0
    return totals.select(
        F.coalesce("positives", F.lit(0).cast("bigint")).alias("positives"),
        F.coalesce("negatives", F.lit(0).cast("bigint")).alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_pairs2").cast("double") / denom).alias("auc"),
    )


def threshold_curve(df: DataFrame, label: str = "is_fraud", score: str = "score") -> DataFrame:
    """Per distinct score: alerts and hits if every row from that score on were alerted, precision, recall and F1.

    `chosen` marks the threshold with the highest F1, of equal ones the highest threshold.
    """
    per_score = df.groupBy(F.col(score).alias("threshold")).agg(F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("hits"))
    ranked = running_totals(per_score, [F.col("threshold").desc()], ["n", "hits"])
    totals = ranked.agg(F.sum("n").alias("rows"), F.sum("hits").alias("frauds"))
    curve = ranked.select(
        "threshold", totals.select("rows").scalar().alias("rows"), totals.select("frauds").scalar().alias("frauds"),
        (F.col("n_before") + F.col("n")).alias("alerts"), (F.col("hits_before") + F.col("hits")).alias("tp"),
    )
    curve = curve.select(
        "*", (F.col("tp") / F.col("alerts")).alias("precision"), F.try_divide(F.col("tp").cast("double"), F.col("frauds").cast("double")).alias("recall"),
        (2 * F.col("tp") / (F.col("alerts") + F.col("frauds"))).alias("f1"),
    )
    best = curve.agg(F.max_by("threshold", F.struct("f1", "threshold")).alias("best")).scalar()
    return curve.withColumn("chosen", F.col("threshold") == best)
