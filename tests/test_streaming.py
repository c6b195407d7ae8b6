"""However rows are cut into batches, and wherever a stream stops, a monitor ends with the result of the whole table."""

from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hallwatch.cli import main
from hallwatch.plans.facts_sql import CURRENT_COMPLAINTS
from hallwatch.plans.results import SHEET_KEY
from hallwatch.plans.star import Star, open_star
from hallwatch.sources.batches import BatchStore
from hallwatch.sources.extracts import Extracts, stream_extract
from hallwatch.sources.schemas import EXTRACTS
from hallwatch.streaming import monitors_sql
from hallwatch.streaming.biometrics import DeviceFailureMonitor
from hallwatch.streaming.complaints import CurrentComplaints, DailyComplaints
from hallwatch.streaming.scores import CenterScoreMonitor
from hallwatch.streaming.tables import StreamOutput
from tests.support import Stopped, assert_matches_sql, table, collect_sorted_tuples

EXPECTED = {
    CurrentComplaints: CURRENT_COMPLAINTS,
    DailyComplaints: monitors_sql.COMPLAINTS_BY_STATE_AND_DAY,
    CenterScoreMonitor: monitors_sql.CENTER_SCORE_METRICS,
    DeviceFailureMonitor: monitors_sql.DEVICE_FAILURES,
}


class FaultInjectingStore(BatchStore):
    """Stops just after it commits batch 1, so that Spark replays it, and once just before it commits batch 2."""

    has_lost_a_batch = False

    def commit(self, name, attempt):
        if name.startswith("2") and not self.has_lost_a_batch:
            self.has_lost_a_batch = True
            raise Stopped(name)
        super().commit(name, attempt)
        if name.startswith("1"):
            raise Stopped(name)


def write_stream_input(data_dir, extract, inbox):
    """Shuffle a table into three files. A quarter of the rows are sent twice."""
    rows = pq.read_table(f"{data_dir}/{extract}.parquet")
    order = np.random.default_rng(0).permutation(len(rows))
    inbox.mkdir()
    for number, part in enumerate(
        np.array_split(np.concatenate([order, order[: len(rows) // 4]]), 3)
    ):
        pq.write_table(rows.take(part), inbox / f"{number}.parquet")
    return str(inbox)


@pytest.mark.parametrize("kind", EXPECTED, ids=lambda kind: kind.__name__)
def test_a_monitor_survives_stops_before_and_after_a_commit(
    spark, sample_dir, tmp_path, kind
):
    store = FaultInjectingStore(spark, str(tmp_path / "store"))
    inbox = write_stream_input(sample_dir, kind.extract, tmp_path / "inbox")
    static = (
        [open_star(spark, sample_dir)]
        if kind in (DailyComplaints, CenterScoreMonitor)
        else []
    )
    monitor = kind(store, *static, batches_per_snapshot=2)
    stream = stream_extract(spark, inbox, kind.extract, files_per_batch=1)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            monitor.follow(stream).awaitTermination()
        assert len(store.committed()) == 2
    monitor.follow(stream).awaitTermination()
    assert_matches_sql(monitor.current(), sample_dir, EXPECTED[kind])


def test_a_correction_moves_a_complaint(spark, awkward_dir, tmp_path):
    monitor = DailyComplaints(
        BatchStore(spark, str(tmp_path)), open_star(spark, awkward_dir)
    )
    lodged = (1, 1, "noise", "low", date(2025, 1, 1), "lodged", datetime(2025, 1, 1))
    corrected = (1, 3, "leak", "high", date(2025, 1, 2), "upheld", datetime(2025, 2, 1))
    counts = []
    for batch, version in enumerate([lodged, corrected, lodged]):
        monitor.absorb(table(spark, EXTRACTS["complaint"].ddl, [version]), batch)
        counts += collect_sorted_tuples(monitor.current())
    assert counts == [
        ("North, Outer", date(2025, 1, 1), 1, 0),
        *[("Söder", date(2025, 1, 2), 1, 1)] * 2,
    ]


def test_a_re_mark_withdraws_the_old_marks_of_every_sitting(
    spark, awkward_dir, tmp_path
):
    monitor = CenterScoreMonitor(
        BatchStore(spark, str(tmp_path)), open_star(spark, awkward_dir)
    )
    markings = Extracts(spark, awkward_dir)["score"]
    monitor.absorb(markings.filter("score_id IN (1, 3)"), 0)
    monitor.absorb(markings, 1)
    assert_matches_sql(monitor.current(), awkward_dir, EXPECTED[CenterScoreMonitor])


def test_a_small_batch_scans_no_more_as_the_history_grows(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.adaptive.enabled": "false"})
    save, scanned = StreamOutput._save, []

    def measured(output, folder, part, changes):
        changes.collect()
        scans = changes._jdf.queryExecution().executedPlan().collectLeaves()
        scanned.extend(
            scans.apply(n).metrics().apply("numOutputRows").value()
            for n in range(scans.size())
        )
        return save(output, folder, part, changes)

    def rows_scanned(kind, history):
        ids = spark.range(history)
        star = Star(
            lambda _: spark.sql("SELECT 1L AS center_id, 'North' AS state_name")
        )
        star.attendance = ids.selectExpr("id", "1L", "1L", "1L").toDF(
            *SHEET_KEY, "center_id", "present"
        )

        def versions(rows, number):
            values = dict.fromkeys(["complaint_id", "candidate_id"], "id") | {
                "exam_session_id": "1",
                "score_id": f"id + {number * history}",
                "complaint_date": f"'2026-01-0{number}'",
                "received_at": f"'2026-02-0{number}'",
            }
            columns = EXTRACTS[kind.extract].columns.items()
            return rows.selectExpr(
                *(
                    f"CAST({values.get(name, 'NULL')} AS {sql}) AS {name}"
                    for name, sql in columns
                )
            )

        monitor = kind(BatchStore(spark, f"{tmp_path}/{kind.__name__}-{history}"), star)
        monitor.absorb(versions(ids, 1), 0)
        scanned.clear()
        with monkeypatch.context() as patch:
            patch.setattr(StreamOutput, "_save", measured)
            monitor.absorb(versions(spark.range(7, history, history // 3), 2), 1)
        counted = "scored" if kind is CenterScoreMonitor else "complaints"
        assert monitor.current().groupBy().sum(counted).first()[0] == history
        return sum(scanned)

    for kind in (DailyComplaints, CenterScoreMonitor):
        assert (
            0 < rows_scanned(kind, 300_000) <= 1.2 * rows_scanned(kind, 30_000) < 10_000
        )


def test_snapshots_are_merged_in_tiers(spark, tmp_path):
    monitor = CurrentComplaints(
        BatchStore(spark, str(tmp_path)), batches_per_snapshot=2
    )
    for batch in range(7):
        monitor.absorb(
            table(
                spark,
                EXTRACTS["complaint"].ddl,
                [(batch, *[None] * 5, datetime(2025, 1, 1))],
            ),
            batch,
        )
    assert collect_sorted_tuples(monitor.current().select("complaint_id")) == [
        (batch,) for batch in range(7)
    ]
    sizes = [
        spark.read.parquet(str(folder)).count()
        for folder in tmp_path.glob("*/batch=*/snapshot/rows")
    ]
    assert sorted(sizes) == [2, 2, 4]


def test_windows_ignore_the_time_zone(spark, awkward_dir, tmp_path):
    inbox = write_stream_input(awkward_dir, "biometric_log", tmp_path / "inbox")
    main(
        [
            "--save",
            str(tmp_path / "windows"),
            "follow",
            "devices",
            inbox,
            str(tmp_path / "output"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "windows")),
        awkward_dir,
        EXPECTED[DeviceFailureMonitor],
    )
