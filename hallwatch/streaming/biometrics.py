"""Monitor biometric checks on exam day to detect failing devices while candidates are still checking in."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hallwatch.operators.versions import latest_per_key
from hallwatch.sources.batches import BatchStore
from hallwatch.streaming.tables import OutputTable, StreamOutput

WINDOW_DURATION = "15 minutes"
LATENESS_THRESHOLD = "1 hour"

_COUNTS_SCHEMA = "device_id string, window_start timestamp_ntz, attempts bigint, no_matches bigint, errors bigint, late bigint"


def count_attempts(
    attempts_df: DataFrame,
    window: str = WINDOW_DURATION,
    late_after: str = LATENESS_THRESHOLD,
) -> DataFrame:
    """Count attempts, failures and late arrivals per device and capture-time window, in streaming or batch mode.

    No watermark is set, because a device may report days late and duplicates may arrive at any time. The streaming
    state therefore retains every attempt ID: run one query per exam cycle and use the RocksDB state store.
    """
    return (
        attempts_df.filter("device_id IS NOT NULL")
        .select(
            "biometric_log_id",
            "device_id",
            F.window("capture_timestamp", window)["start"].alias("window_start"),
            "match_status",
            F.expr(
                f"received_at > capture_timestamp + INTERVAL {late_after} AS is_late"
            ),
        )
        .dropDuplicates(["biometric_log_id"])
        .groupBy("device_id", "window_start")
        .agg(
            F.count("*").alias("attempts"),
            F.expr("count_if(match_status = 'no_match') AS no_matches"),
            F.expr("count_if(match_status = 'error') AS errors"),
            F.count_if("is_late").alias("late"),
        )
    )


class DeviceFailureMonitor:
    """Persisted failure counts per device and window. Each micro-batch writes only the windows it updated."""

    extract = "biometric_log"

    def __init__(self, store: BatchStore, **options):
        # A window's attempt count only increases, so the row with the highest count is the latest.
        keep_latest = partial(
            latest_per_key, key=["device_id", "window_start"], version=["attempts"]
        )
        self._output = StreamOutput(
            store,
            windows=OutputTable(StructType.fromDDL(_COUNTS_SCHEMA), keep_latest),
            **options,
        )

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query with a trigger ``interval`` such as ``"1 minute"``, or run until caught up."""
        return self._output.follow(
            count_attempts(stream_df), self._store_windows, interval
        )

    def current(self) -> DataFrame:
        """Return the current counts and ``failure_rate`` per device and window."""
        return self._output.read("windows").selectExpr(
            "device_id",
            "window_start",
            "attempts",
            "no_matches",
            "errors",
            "(no_matches + errors) / attempts AS failure_rate",
            "late",
        )

    def _store_windows(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._output.commit(batch_id, lambda save: save("windows", batch_df)):
            # A replayed micro-batch is already committed, but Spark updates its state only if the rows are consumed.
            batch_df.write.format("noop").mode("append").save()
