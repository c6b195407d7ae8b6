"""Test that results are deterministic across partition counts and recomputation after executor loss."""

import pytest

from hallwatch.plans.logistics import allocate_seats
from hallwatch.plans.screening import linked_registrations
from tests.support import collect_sorted_tuples


def simulate_shuffle_loss(spark):
    """Unregister all shuffle output, as Spark does when the executor holding it is lost."""
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "query", [allocate_seats, linked_registrations], ids=lambda query: query.__name__
)
def test_recomputation_is_deterministic(spark, sample_dir, settings, query):
    expected = collect_sorted_tuples(query(spark, sample_dir))
    settings(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    result_df = query(spark, sample_dir)
    assert collect_sorted_tuples(result_df) == expected
    simulate_shuffle_loss(spark)
    assert collect_sorted_tuples(result_df) == expected
