"""Run all models in one job. Features are built once, and independent models run concurrently."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hallwatch.jobs.workspace import Workspace
from hallwatch.operators.forecasting import forecast_summary, linear_forecast
from hallwatch.plans import fairness
from hallwatch.plans.classifier import RiskModel
from hallwatch.plans.detection import run_detectors, evaluate_detectors
from hallwatch.plans.distributions import complaint_series
from hallwatch.plans.features import FEATURES, LABEL, CenterFeatures
from hallwatch.plans.segments import profile_segments, segment_centers
from hallwatch.plans.star import Star, open_star, with_center_details
from hallwatch.runtime import run_concurrently, materialize, scratch_scope
from hallwatch.sources.batches import BatchStore, format_run_name
from hallwatch.sources.csv_files import read_csv, write_csv
from hallwatch.sources.models import ModelBundle
from hallwatch.sources.reports import store_table
from hallwatch.sources.schemas import Table

_PREDICTION_COLUMNS = {
    "center_id": "bigint",
    "state_name": "string",
    LABEL: "boolean",
    "isolation_forest_score": "double",
    "isolation_forest_anomaly": "boolean",
    "lof_score": "double",
    "lof_anomaly": "boolean",
    "dbscan_cluster": "int",
    "dbscan_anomaly": "boolean",
    "ensemble_anomaly_votes": "int",
    "risk_probability": "double",
    "kmeans_segment": "int",
    "segment_label": "string",
}
CENTER_OUTPUTS = Table(
    {**_PREDICTION_COLUMNS, "n_present": "bigint", **dict.fromkeys(FEATURES, "double")}
)
TOP_FACTOR_COLUMNS = ("top_factor_1", "top_factor_2", "top_factor_3")
TOP_FACTORS = Table(
    {
        "center_id": "bigint",
        "risk_probability": "double",
        **dict.fromkeys(TOP_FACTOR_COLUMNS, "string"),
    }
)


class ModelRun:
    """Reads and writes the artifacts of a single model suite run."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    def center_outputs(self) -> DataFrame:
        """Return one row per center with its features and all model outputs."""
        return read_csv(
            self._spark, self._path("center_outputs.csv"), CENTER_OUTPUTS.ddl
        )

    def top_factors(self) -> DataFrame:
        """Return one row per center with its top three contributing factors."""
        return read_csv(self._spark, self._path("top_factors.csv"), TOP_FACTORS.ddl)

    def write(self, star: Star) -> None:
        """Run all models and write their results, evaluation metrics and fairness checks."""
        run_concurrently(
            self._spark,
            partial(self._model_centers, star),
            partial(self._forecast, star),
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _store(self, name: str, df: DataFrame) -> None:
        df.write.parquet(self._path(name))

    def _model_centers(self, star: Star) -> None:
        features = CenterFeatures.of(star)
        detections, scores, segments = run_concurrently(
            features.standardized.sparkSession,
            lambda: materialize(run_detectors(features)),
            partial(self._classify, star, features),
            partial(self._segment, features),
        )
        outputs = with_center_details(features.table, star, "state_name")
        for results in (detections, scores, segments):
            outputs = outputs.join(results.drop(LABEL), "center_id")
        run_concurrently(
            self._spark,
            lambda: write_csv(
                CENTER_OUTPUTS.conform(outputs), self._path("center_outputs.csv")
            ),
            lambda: self._store("detector_metrics", evaluate_detectors(detections)),
            lambda: self._store(
                "fairness_flag_independence",
                fairness.check_flag_state_independence(star, detections),
            ),
        )

    def _classify(self, star: Star, features: CenterFeatures) -> DataFrame:
        model = RiskModel.train(features.table)
        scores = materialize(model.scores())
        run_concurrently(
            self._spark,
            lambda: write_csv(model.top_factors(), self._path("top_factors.csv")),
            lambda: self._store("holdout_report", model.holdout_report()),
            lambda: self._store(
                "fairness_state_correlation",
                fairness.correlate_risk_with_state(star, scores),
            ),
            lambda: self._store(
                "fairness_proxy_confound",
                fairness.check_connectivity_confounding(star, scores),
            ),
            lambda: ModelBundle(model.classifier, features.scaler).save(
                self._spark, self._path("model")
            ),
        )
        return scores

    def _segment(self, features: CenterFeatures) -> DataFrame:
        segments = segment_centers(features)
        profiles = store_table(
            profile_segments(features.table, segments),
            self._path("segment_profiles.csv"),
        )
        return segments.join(
            profiles.select("kmeans_segment", "segment_label"), "kmeans_segment"
        )

    def _forecast(self, star: Star) -> None:
        daily_complaints = materialize(complaint_series(star["fact_complaint"]))
        self._store("forecast_summary", forecast_summary(daily_complaints))
        write_csv(
            linear_forecast(daily_complaints).sortWithinPartitions("ds"),
            self._path("complaint_forecast.csv"),
        )


def run_model_suite(star: Star, store: BatchStore, at: datetime) -> ModelRun:
    """Run the model suite and store its artifacts under timestamp ``at``, unless that run already exists."""
    spark = store.spark
    return ModelRun(
        spark,
        store.write_once(
            format_run_name(at), lambda run_dir: ModelRun(spark, run_dir).write(star)
        ),
    )


def ml_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Run the model suite, write to ``<output_dir>/models``, and return all model predictions for each center."""
    workspace = Workspace(spark, output_dir)
    with scratch_scope():
        model_run = run_model_suite(
            open_star(spark, data_dir), workspace.store("models"), at or datetime.now()
        )
    return model_run.center_outputs().select(*_PREDICTION_COLUMNS)
