"""Tests for CSV I/O, batch commits and scratch tables."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from hallwatch.plans.validation import validate_required_columns
from hallwatch.runtime import (
    run_concurrently,
    materialize,
    materialize_with_count,
    scratch_scope,
    get_checkpoint_dir,
)
from hallwatch.sources.batches import BatchStore
from hallwatch.sources.csv_files import read_csv, write_csv
from hallwatch.sources.extracts import Extracts
from tests.support import (
    Stopped,
    inject_failure_before_commit,
    table,
    collect_sorted_tuples,
)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic edge cases chosen to stress CSV quoting, escaping and encoding.
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "é",
        "#",
        "null",
        "\0",
        "﻿",
        " ",
        "",
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)]
    df = table(
        spark,
        "a string, id bigint, b string",
        [(text, row_id, text) for row_id, text in enumerate(texts)],
    )
    write_csv(df, str(tmp_path / "texts"))
    actual_df = read_csv(spark, str(tmp_path / "texts"), df.schema).select(
        "id", "a", "b"
    )
    assert collect_sorted_tuples(actual_df) == [
        (row_id, text or None, text or None) for row_id, text in enumerate(texts)
    ]


def test_csv_round_trip_preserves_all_data_types(spark, tmp_path):
    schema = """
        id bigint, at timestamp_ntz, day date, mark decimal(6,2), km double, ok boolean, notes array<struct<a: string>>
    """
    timestamp = datetime(2025, 10, 5, 2, 15, 0, 123456)
    rows = [
        (
            2**63 - 1,
            timestamp,
            date(1999, 12, 31),
            Decimal("-1.05"),
            0.1 + 0.2,
            True,
            [('say "x",\n',), None, (None,)],
        ),
        (-(2**63), None, None, None, 1e-300, False, []),
        (0, None, None, None, None, None, None),
    ]
    write_csv(table(spark, schema, rows), str(tmp_path / "types"))
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "types"), schema)
    ) == sorted(rows)


def test_read_csv_accepts_decimal_formatted_integers_and_crlf(spark, tmp_path):
    (tmp_path / "ids.csv").write_bytes(
        b"id,name\r\n7.0,a\r\n9007199254740993.0,b\r\n,c\r\n"
    )
    actual_df = read_csv(spark, str(tmp_path / "ids.csv"), "id bigint, name string")
    assert collect_sorted_tuples(actual_df) == [
        (None, "c"),
        (7, "a"),
        (9007199254740993, "b"),
    ]


def test_read_csv_preserves_quoted_line_breaks_in_lf_and_crlf_files(spark, tmp_path):
    texts = [
        "".join(parts) for parts in product(["\r\n", "\n", "\r", "a", '"'], repeat=3)
    ]
    quoted_texts = ['"' + text.replace('"', '""') + '"' for text in texts]
    records = [
        "first,id,last",
        *(f"{text},{row_id},{text}" for row_id, text in enumerate(quoted_texts)),
        "",
    ]
    for name, line_ending in {"unix": "\n", "windows": "\r\n"}.items():
        (tmp_path / f"{name}.csv").write_bytes(line_ending.join(records).encode())
    actual_df = read_csv(
        spark, str(tmp_path), "first string, id bigint, last string"
    ).select("id", "first", "last")
    assert collect_sorted_tuples(actual_df) == [
        (row_id, text, text) for row_id, text in enumerate(texts) for _ in range(2)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "id,day\n7.5,\n",
        "id,day\nseven,\n",
        "id,day\n7,May\n",
        "id,day\n7,,\n",
        "day,id\n,7\n",
    ],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="no valid integer|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "bad.csv"), "id bigint, day date").collect()


def test_csv_columns_are_resolved_by_name_and_missing_column_is_reported(
    spark, make_extracts
):
    data_dir = make_extracts()
    with open(f"{data_dir}/candidate.csv", "w") as file:
        file.write("nickname,full_name,candidate_id\nAl,Made-up Name,1\n")
    assert collect_sorted_tuples(
        Extracts(spark, data_dir)["candidate"].select("candidate_id", "full_name")
    ) == [(1, "Made-up Name")]
    assert collect_sorted_tuples(
        validate_required_columns(spark, data_dir).filter("violations > 0")
    ) == [("candidate", "assigned_center_id", 1, 1)]


def test_batch_write_is_idempotent_and_visible_only_after_commit(
    spark, tmp_path, monkeypatch
):
    store = BatchStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure_before_commit(patch, lambda root, name: True)
        store.write_once("b", spark.range(9).write.parquet)
    assert store.read("id bigint").isEmpty()
    with pytest.raises(FileNotFoundError):
        store.latest()

    first_batch = store.write_once("b", spark.range(2).write.parquet)
    second_batch = store.write_once("a", spark.range(1).write.parquet)
    assert store.write_once("b", spark.range(9).write.parquet) == first_batch
    assert store.latest() == second_batch
    assert collect_sorted_tuples(store.read("id bigint")) == [(0,), (0,), (1,)]


def test_append_missing_commits_empty_batches(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    assert store.append_missing("id", [0, -5], lambda _: spark.range(1)) == [0, -5]
    assert store.append_missing("id", [0, -5], lambda _: spark.range(1)) == []
    assert collect_sorted_tuples(store.read("id bigint")) == [(0,)]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df, row_count = materialize_with_count(spark.range(5))
    assert row_count == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    outer_df = materialize(spark.range(1))
    with scratch_scope() as retain:
        [inner_df] = run_concurrently(spark, lambda: materialize(spark.range(2)))
        retained_df = retain(inner_df.union(outer_df))
    assert [exists_on_disk(df) for df in (outer_df, inner_df, retained_df)] == [
        True,
        False,
        True,
    ]
    assert retained_df.count() == 3


def test_local_session_uses_temp_checkpoint_dir_only_when_unconfigured(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "shared"}, sparkContext=context
            )
        )
        == "shared"
    )
    assert checkpoint_dirs == [None]
    assert get_checkpoint_dir(
        SimpleNamespace(conf={}, sparkContext=context)
    ).startswith(str(tmp_path))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_shared_checkpoint_dir(master):
    unconfigured_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(unconfigured_session)
