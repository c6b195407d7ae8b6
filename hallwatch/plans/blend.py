"""Final risk score: a weighted blend of the interpretable composite index and the model's predicted probability."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.functions.bands import risk_band
from hallwatch.functions.numbers import round_half_even
from hallwatch.operators.evaluation import count_top_k_hits
from hallwatch.plans.classifier import RiskModel
from hallwatch.plans.features import LABEL, CenterFeatures
from hallwatch.plans.risk import COMPOSITE_SCORE_COL, risk_scores
from hallwatch.plans.star import open_star
from hallwatch.runtime import run_concurrently, materialize

STATISTICAL_SCORE_COL = "sql_statistical_risk_score"
MODEL_SCORE_COL = "ml_risk_score_0_100"
FINAL_SCORE_COL = "final_integrity_risk_score"


def blend_scores(
    index_df: DataFrame, predictions_df: DataFrame, index_weight: float = 0.5
) -> DataFrame:
    """Join the composite index to the model predictions and add both scores, their blend and its risk band.

    A missing index defaults to 0. Centers the model could not score get a null final score. About half of the
    blended values are exact rounding ties, so the blend uses decimal arithmetic with half-even rounding.
    """
    scores_df = index_df.join(predictions_df, "center_id", "full").withColumns(
        {
            STATISTICAL_SCORE_COL: F.coalesce(COMPOSITE_SCORE_COL, F.lit(0.0)),
            MODEL_SCORE_COL: round_half_even(100 * F.col("risk_probability")),
        }
    )
    weight = Decimal(str(index_weight))
    decimals = {
        name: F.col(name).cast("decimal(12,1)")
        for name in (STATISTICAL_SCORE_COL, MODEL_SCORE_COL)
    }
    blend = F.bround(
        decimals[STATISTICAL_SCORE_COL] * F.lit(weight)
        + decimals[MODEL_SCORE_COL] * F.lit(1 - weight),
        1,
    ).cast("double")
    return scores_df.withColumn(FINAL_SCORE_COL, blend).withColumn(
        "risk_band", risk_band(F.col(FINAL_SCORE_COL))
    )


def count_top_k_anomalies(scores_df: DataFrame, k: int = 10) -> DataFrame:
    """Count the known anomalous centers in the top ``k`` for each of the three scores."""
    hits_df = count_top_k_hits(
        scores_df,
        {
            "final": FINAL_SCORE_COL,
            "statistical": STATISTICAL_SCORE_COL,
            "ml": MODEL_SCORE_COL,
        },
        LABEL,
        "center_id",
        k,
    )
    return hits_df.withColumn(
        "total_anomalous", scores_df.agg(F.count_if(LABEL)).scalar()
    )


def top_k_recovery(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Count the known anomalous centers in the top ``k`` by the final, statistical and model scores.

    The model's result is optimistic because it includes the training centers; the holdout report avoids this bias.
    """
    star = open_star(spark, data_dir)
    index_df, model = run_concurrently(
        spark,
        lambda: risk_scores(star, LABEL),
        lambda: RiskModel.train(CenterFeatures.of(star).table),
    )
    blended_df = blend_scores(index_df, model.scores().drop(LABEL))
    return count_top_k_anomalies(
        materialize(
            blended_df.select(
                "center_id",
                LABEL,
                FINAL_SCORE_COL,
                STATISTICAL_SCORE_COL,
                MODEL_SCORE_COL,
            )
        ),
        k,
    )
