"""Supervised risk model: training, holdout evaluation, explanations and persistence."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.operators.boosting import BoostingSettings, Classifier, fit_classifier
from hallwatch.operators.evaluation import classification_report, roc_auc
from hallwatch.operators.explanations import (
    base_value,
    feature_importance,
    shapley_values,
    with_top_factors,
)
from hallwatch.operators.joins import with_event_counts, union_all
from hallwatch.operators.sampling import assign_stratified_folds, split_by_class
from hallwatch.plans.features import (
    FEATURES,
    LABEL,
    CenterFeatures,
    build_feature_table,
)
from hallwatch.plans.star import open_star, with_center_details
from hallwatch.runtime import run_concurrently, materialize, create_scratch_dir
from hallwatch.sources.models import ModelBundle


@dataclass(frozen=True)
class RiskModel:
    """A fitted classifier and the center features, with a ``split`` column marking the training rows."""

    classifier: Classifier
    centers: DataFrame
    label: str

    @classmethod
    def train(
        cls,
        features: DataFrame,
        label_col: str = LABEL,
        settings: BoostingSettings = BoostingSettings(),
    ) -> "RiskModel":
        """Fit a classifier for ``label_col`` on unscaled features, holding out 30 percent of each class."""
        centers = materialize(
            split_by_class(features, "center_id", label_col, seed=settings.seed)
        )
        classifier = fit_classifier(
            centers.filter("split = 'train'"),
            "center_id",
            FEATURES,
            label_col,
            settings,
        )
        return cls(classifier, centers, label_col)

    def scores(self) -> DataFrame:
        """Predict ``risk_probability`` for every center. Scores on the training set are optimistic."""
        probability = self.classifier.probability().alias("risk_probability")
        scored = self.centers.select("center_id", self.label, "split", probability)
        return scored.withColumn("predicted", F.col("risk_probability") > 0.5)

    def holdout_report(self) -> DataFrame:
        """Compute precision, recall, F1, accuracy and ROC AUC on the holdout set."""
        holdout = materialize(self.scores().filter("split = 'test'"))
        auc = roc_auc(holdout, ["risk_probability"], self.label, "center_id").select(
            "roc_auc"
        )
        report = classification_report(
            holdout, self.label, "predicted", classes=("normal", "anomalous")
        )
        return report.withColumn("roc_auc", auc.scalar())

    def explained(self) -> DataFrame:
        """Return the centers with an ``attributions`` array holding one Shapley value per feature."""
        return self.centers.withColumn("attributions", shapley_values(self.classifier))

    def top_factors(self) -> DataFrame:
        """Return each center's risk probability, rounded to three decimals, and its top three risk factors."""
        probability = F.round(self.classifier.probability(), 3).alias(
            "risk_probability"
        )
        attributions = self.explained().select("center_id", probability, "attributions")
        return with_top_factors(attributions, "attributions", FEATURES)


def _train_model(spark: SparkSession, data_dir: str) -> RiskModel:
    return RiskModel.train(CenterFeatures.of(open_star(spark, data_dir)).table)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled centers with at least one present candidate into stratified training and test sets."""
    star = open_star(spark, data_dir)
    attended_centers = (
        star.attendance.filter("present > 0").select("center_id").distinct()
    )
    return split_by_class(
        with_center_details(attended_centers, star, LABEL).dropna(), "center_id", LABEL
    )


def risk_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on labelled centers and predict a risk probability for every center."""
    return _train_model(spark, data_dir).scores()


def risk_model_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the classifier on the holdout set."""
    return _train_model(spark, data_dir).holdout_report()


def risk_model_weak_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier with past investigations as weak labels, since a real exam board has no ground truth."""
    star = open_star(spark, data_dir)
    centers = with_event_counts(
        build_feature_table(star),
        "center_id",
        investigations=star["fact_investigation"],
    )
    labelled = materialize(
        centers.selectExpr("center_id", *FEATURES, "investigations > 0 AS investigated")
    )
    return RiskModel.train(labelled, "investigated").scores().drop("predicted")


def risk_model_out_of_fold_scores(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Compute an out-of-fold risk probability for each labelled center.

    Anomalous centers are rare, so a single holdout set contains only a few; cross-validation evaluates on all of them.
    A center labelled normal that still scores high may be mislabelled and should be reviewed.
    """
    labelled = materialize(
        build_feature_table(open_star(spark, data_dir)).filter(f"{LABEL} IS NOT NULL")
    )
    centers = materialize(assign_stratified_folds(labelled, "center_id", LABEL, folds))

    def score_fold(fold: int) -> DataFrame:
        probability = fit_classifier(
            centers.filter(f"fold <> {fold}"), "center_id", FEATURES, LABEL
        ).probability()
        return centers.filter(f"fold = {fold}").select(
            "center_id", LABEL, "fold", probability.alias("risk_probability")
        )

    return union_all(
        run_concurrently(spark, *(partial(score_fold, fold) for fold in range(folds)))
    )


def risk_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per center and feature. A center's attributions and the base value sum to its log-odds."""
    model = _train_model(spark, data_dir)
    index = F.col("feature_index")
    return (
        model.explained()
        .withColumn("log_odds", model.classifier.log_odds())
        .select("*", F.posexplode("attributions").alias("feature_index", "attribution"))
        .select(
            "center_id",
            F.lit(list(FEATURES))[index].alias("feature"),
            index,
            F.array(*FEATURES)[index].alias("feature_value"),
            "attribution",
            F.lit(base_value(model.classifier)).cast("double").alias("base_value"),
            "log_odds",
        )
    )


def top_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each center's top three risk factors as readable text for auditors."""
    return _train_model(spark, data_dir).top_factors()


def global_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their contribution to predicted risk across all centers."""
    importance = feature_importance(
        _train_model(spark, data_dir).explained(), "attributions", FEATURES
    )
    return importance.withColumnRenamed("explained", "centers")


def score_with_saved_model(features: DataFrame, model_dir: str) -> DataFrame:
    """Add ``risk_probability`` and a ``scaled_`` copy of each feature. Columns are resolved by name, in any order."""
    bundle = ModelBundle.load(features.sparkSession, model_dir)
    scaled_cols = {
        f"scaled_{feature}": bundle.scaler.scaled(feature)
        for feature in bundle.classifier.features
    }
    return features.withColumns(
        {"risk_probability": bundle.classifier.probability(), **scaled_cols}
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload the model, and return the reloaded model's scores alongside the original scores."""
    model_dir = f"{output_dir or create_scratch_dir(spark, 'model')}/model"
    features = CenterFeatures.of(open_star(spark, data_dir))
    model = RiskModel.train(features.table)
    ModelBundle(model.classifier, features.scaler).save(spark, model_dir)
    reloaded = score_with_saved_model(
        features.table.select("center_id", *reversed(FEATURES)), model_dir
    ).selectExpr(
        "center_id", "risk_probability AS reloaded_probability", "scaled_avg_score"
    )
    return (
        model.scores()
        .select("center_id", "risk_probability")
        .join(reloaded, "center_id")
    )
