"""Save and load a fitted classifier, its scaler and its feature order as a single Parquet row."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hallwatch.operators.boosting import Classifier
from hallwatch.operators.scaling import Scaler
from hallwatch.operators.trees import TREE_SCHEMA, Tree

_SCHEMA = f"""
    features array<string>,
    prior double,
    trees array<struct<{TREE_SCHEMA}>>,
    scaler array<struct<feature string, mean double, deviation double>>
"""


@dataclass(frozen=True)
class ModelBundle:
    """The model artifacts needed to score new centers without retraining. Loading never executes stored code."""

    classifier: Classifier
    scaler: Scaler

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the bundle to a new directory."""
        record = {
            "features": self.classifier.features,
            "prior": self.classifier.prior,
            "trees": [
                tree.to_record(index)
                for index, tree in enumerate(self.classifier.trees)
            ],
            "scaler": [
                (feature, *stats) for feature, stats in self.scaler.statistics.items()
            ],
        }
        arrow_table = pa.Table.from_pylist(
            [record], to_arrow_schema(StructType.fromDDL(_SCHEMA))
        )
        spark.createDataFrame(arrow_table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelBundle":
        record = spark.read.schema(_SCHEMA).parquet(path).first()
        trees = tuple(Tree.from_record(tree) for tree in record.trees)
        scaler = Scaler(
            {feature: (mean, stddev) for feature, mean, stddev in record.scaler}
        )
        return cls(Classifier(tuple(record.features), trees, record.prior), scaler)
