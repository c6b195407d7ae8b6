"""Metrics for evaluating flags and scores against ground-truth labels. Unlabelled rows are not evaluated."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.functions.numbers import ratio_or_zero
from hallwatch.operators.joins import create_single_row_df, union_all
from hallwatch.operators.ranking import with_row_position, get_top_rows


def _with_precision_recall_f1(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "precision": ratio_or_zero("true_positives", "flagged"),
            "recall": ratio_or_zero("true_positives", "positives"),
            "f1": ratio_or_zero(
                2 * F.col("true_positives"), F.col("flagged") + F.col("positives")
            ),
        }
    )


def evaluate_flags(
    df: DataFrame, flag_cols: Mapping[str, str], label_col: str, name: str
) -> DataFrame:
    """Compute counts, precision, recall and F1 per flag in one pass. Column ``name`` holds the ``flag_cols`` keys."""
    label = F.col(label_col)
    counts = [
        F.struct(
            F.lit(flag_name).alias(name),
            F.count("*").alias("labelled"),
            F.count_if(label).alias("positives"),
            F.count_if(flag_col).alias("flagged"),
            F.count_if(F.col(flag_col) & label).alias("true_positives"),
        )
        for flag_name, flag_col in flag_cols.items()
    ]
    return _with_precision_recall_f1(
        df.filter(label.isNotNull())
        .agg(F.array(*counts).alias("flags"))
        .select(F.inline("flags"))
    )


def classification_report(
    df: DataFrame, label_col: str, prediction_col: str, classes: tuple[str, str]
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and weighted averages and overall accuracy.

    ``classes`` names the negative and positive class, in that order.
    """
    class_labels = F.explode(
        F.create_map(F.lit(classes[0]), F.lit(False), F.lit(classes[1]), F.lit(True))
    )
    counts = df.filter(F.col(label_col).isNotNull()).selectExpr(
        "count(*) AS n",
        f"count_if(`{label_col}`) AS actual",
        f"count_if(`{prediction_col}`) AS called",
        f"count_if(`{label_col}` AND `{prediction_col}`) AS both_true",
        f"count_if(`{label_col}` = `{prediction_col}`) AS correct",
    )
    class_metrics = _with_precision_recall_f1(
        counts.select("*", class_labels.alias("class_name", "side")).select(
            "class_name",
            F.expr("if(side, actual, n - actual) AS positives"),
            F.expr("if(side, called, n - called) AS flagged"),
            F.expr("if(side, both_true, correct - both_true) AS true_positives"),
            ratio_or_zero("correct", "n").alias("accuracy"),
        )
    )
    weights = F.expr(
        "explode(map(class_name, 1L, 'macro_avg', 1L, 'weighted_avg', positives))"
    )
    means = [
        ratio_or_zero(F.sum(F.col(metric) * F.col("weight")), F.sum("weight")).alias(
            metric
        )
        for metric in ("precision", "recall", "f1")
    ]
    return (
        class_metrics.select("*", weights.alias("report_row", "weight"))
        .groupBy("report_row")
        .agg(
            *means,
            F.sum("positives").alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )


def roc_auc(
    df: DataFrame, score_cols: Sequence[str], label_col: str, key: str
) -> DataFrame:
    """Compute the exact ROC AUC of each score column, as ``score_name, positives, negatives, roc_auc``.

    Uses the rank sum of the positives, with average ranks for ties, to avoid pairwise comparisons. The AUC is null
    if either class is empty.
    """
    scores = df.unpivot(
        [key, label_col], list(score_cols), "score_name", "score"
    ).dropna(subset=[label_col, "score"])
    tie_groups = (
        with_row_position(scores, ["score", key], by=["score_name"])
        .groupBy("score_name", "score")
        .agg(
            F.count_if(label_col).alias("hits"),
            F.count_if(~F.col(label_col)).alias("misses"),
            ((F.min("position") + F.max("position")) / 2).alias("mean_position"),
        )
    )
    score_names = create_single_row_df(df.sparkSession).select(
        F.explode(F.lit(list(score_cols))).alias("score_name")
    )
    return (
        union_all([tie_groups, score_names])
        .groupBy("score_name")
        .agg(
            F.expr("coalesce(sum(hits), 0L) AS positives"),
            F.expr("coalesce(sum(misses), 0L) AS negatives"),
            F.expr(
                "sum(hits * mean_position) - double(sum(hits)) * (sum(hits) - 1) / 2 AS wins"
            ),
        )
        .withColumn(
            "roc_auc", F.expr("try_divide(wins, double(positives) * negatives)")
        )
        .drop("wins")
    )


def count_top_k_hits(
    df: DataFrame, score_cols: Mapping[str, str], label_col: str, key: str, k: int = 10
) -> DataFrame:
    """Count the positive labels among the top ``k`` rows for each score column. ``df`` is read once per score."""
    return union_all(
        get_top_rows(df, score_col, key, k).agg(
            F.lit(score_name).alias("score_name"),
            F.count("*").alias("top_size"),
            F.count_if(label_col).alias("recovered"),
            (F.count("*") - F.count_if(label_col)).alias("false_positives"),
        )
        for score_name, score_col in score_cols.items()
    )
