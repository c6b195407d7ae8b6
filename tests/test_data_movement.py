"""Test that load and conversion jobs avoid unnecessary shuffles and writes. All rows are synthetic."""

from pathlib import Path

import pytest

from hallwatch.jobs import warehouse
from hallwatch.jobs.conversion import build_sitting_reconciliation
from hallwatch.operators import versions
from hallwatch.plans.dimensions import build_dim_candidate
from hallwatch.sources.batches import BatchStore
from hallwatch.sources.csv_files import read_csv, write_csv
from hallwatch.sources.extracts import Extracts
from hallwatch.sources.warehouse import Warehouse
from tests.support import count_shuffled_rows, table, collect_sorted_tuples


def get_stored_bytes(directory):
    return sum(path.stat().st_size for path in Path(directory).rglob("part-*"))


def test_compressed_csv_is_split_into_smaller_files_and_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hallwatch.sources.csv_files.ROWS_PER_COMPRESSED_FILE", 500)
    df = table(
        spark,
        "id bigint, text string",
        [(n, f' Hall "{n}",\r\nEast\n') for n in range(2000)],
    ).coalesce(1)
    write_csv(df, str(tmp_path / "plain"))
    write_csv(df, str(tmp_path / "packed"), compressed=True)
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "packed"), df.schema)
    ) == collect_sorted_tuples(df)
    assert len(list((tmp_path / "packed").glob("part-*.csv.gz"))) == 4
    assert (
        get_stored_bytes(tmp_path / "packed") < get_stored_bytes(tmp_path / "plain") / 3
    )


@pytest.mark.parametrize("most_keys", [0, 100])
def test_drops_only_exact_duplicates(spark, monkeypatch, most_keys):
    monkeypatch.setattr(versions, "_MOST_BROADCAST_KEYS", most_keys)
    distinct_rows = [(None, None), (None, "a"), (1, "a"), (2, None), (2, "a"), (3, "a")]
    df = table(spark, "id bigint, text string", distinct_rows + distinct_rows[:3] * 2)
    assert collect_sorted_tuples(versions.deduplicate_rows(df, "id")) == distinct_rows
    assert collect_sorted_tuples(
        versions.deduplicate_rows(df.filter("id = 3"), "id")
    ) == [(3, "a")]
    assert (
        collect_sorted_tuples(versions.deduplicate_rows(df.filter("id = 4"), "id"))
        == []
    )


def test_shuffles_full_rows_only_for_duplicate_candidates(spark, make_extracts):
    extracts_dir = make_extracts(
        candidate=[dict(candidate_id=n % 1000) for n in range(1010)]
    )
    candidates_df = build_dim_candidate(spark, extracts_dir)
    assert candidates_df.count() == 1000
    assert count_shuffled_rows(candidates_df) <= 20


def test_warehouse_is_smaller_than_default_parquet(spark, make_extracts, tmp_path):
    extracts_dir = make_extracts(
        candidate=[
            dict(candidate_id=n, national_id_number=f"ZZ{n}") for n in range(5000)
        ]
    )
    store = BatchStore(spark, str(tmp_path / "warehouse"))
    loaded_warehouse = warehouse.load_warehouse(Extracts(spark, extracts_dir), store)
    loaded_warehouse.table("dim_candidate").write.parquet(str(tmp_path / "default"))
    assert get_stored_bytes(f"{store.latest()}/dim_candidate") < 0.7 * get_stored_bytes(
        tmp_path / "default"
    )


def test_reconciliation_shuffles_sittings_once(spark, make_extracts, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    extracts_dir = make_extracts(
        exam_center=[dict(exam_center_id=1, cctv_camera_count=4)],
        candidate=[dict(candidate_id=n, assigned_center_id=1) for n in range(10)],
        allocation=[
            dict(allocation_id=n % 1000, candidate_id=n % 10, exam_session_id=1)
            for n in range(1010)
        ],
    )
    reconciliation_df = build_sitting_reconciliation(Extracts(spark, extracts_dir))
    assert collect_sorted_tuples(
        reconciliation_df.select("allocation_id", "cctv_camera_count")
    ) == [(n, 4) for n in range(1000)]
    assert count_shuffled_rows(reconciliation_df) < 1100


def test_fact_validation_does_not_shuffle_by_center(
    spark, make_extracts, settings, tmp_path, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    extracts_dir = make_extracts(
        exam_center=[dict(exam_center_id=n**3) for n in range(20_000)],
        candidate=[
            dict(candidate_id=n, assigned_center_id=center_id)
            for n, center_id in enumerate([8, 9, None])
        ],
        allocation=[
            dict(allocation_id=n, candidate_id=n, exam_session_id=1) for n in range(3)
        ],
    )
    plans = {}
    original_write_fact = Warehouse.write_fact

    def write_fact_spy(target_warehouse, name, validated_df):
        plans[name] = validated_df._jdf.queryExecution().executedPlan().toString()
        original_write_fact(target_warehouse, name, validated_df)

    monkeypatch.setattr(Warehouse, "write_fact", write_fact_spy)
    loaded_warehouse = warehouse.load_warehouse(
        Extracts(spark, extracts_dir), BatchStore(spark, str(tmp_path))
    )
    assert collect_sorted_tuples(
        loaded_warehouse.table("fact_exam_performance").select("center_id")
    ) == [(None,), (8,)]
    assert collect_sorted_tuples(
        loaded_warehouse.quarantine("fact_exam_performance").select("center_id")
    ) == [(9,)]
    assert len(plans) == 8
    assert [
        name for name, plan in plans.items() if "hashpartitioning(center_id" in plan
    ] == []


def test_append_builds_only_new_referenced_candidates(
    spark, make_extracts, tmp_path, monkeypatch
):
    initial_dir = make_extracts(candidate=[dict(candidate_id=n) for n in range(100)])
    incremental_dir = make_extracts(
        candidate=[dict(candidate_id=n) for n in (*range(102), 100)],
        allocation=[
            dict(allocation_id=n, candidate_id=n, exam_session_id=1)
            for n in (99, 100, 500)
        ],
    )
    initial_warehouse = warehouse.load_warehouse(
        Extracts(spark, initial_dir), BatchStore(spark, str(tmp_path))
    )
    builder_input_rows = []
    original_builder = warehouse.BUILDERS["dim_candidate"]

    def builder_spy(tables):
        builder_input_rows.extend(
            collect_sorted_tuples(tables["candidate"].select("candidate_id"))
        )
        return original_builder(tables)

    monkeypatch.setitem(warehouse.BUILDERS, "dim_candidate", builder_spy)
    updated_warehouse = warehouse.append_sessions(
        Extracts(spark, incremental_dir), initial_warehouse
    )
    assert collect_sorted_tuples(
        updated_warehouse.table("dim_candidate").select("candidate_id")
    ) == [(n,) for n in range(101)]
    assert set(builder_input_rows) == {(100,)}
