"""Tests for license scanning, using handwritten texts and a SQL reference query."""

import pytest

from hallwatch.llm import queries, queries_sql
from hallwatch.llm.license_templates import NOTICES
from hallwatch.llm.licenses import scan_licenses
from tests.llm.support import index_by_id, documents, generate_text
from tests.support import assert_matches_sql

MIT_LICENSE_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction'
)


def test_phrases_match_consecutive_words(spark):
    expected = {
        "CC BY": (2, 1, 0, 0, "cc-by"),
        "x ALL\n rights--reserved; cc_by, cc cc by General Public License": (
            12,
            4,
            1,
            9,
            "cc-by,gpl,reserved",
        ),
        "all rights reservedé all rights": (5, 0, None, None, ""),
        "rights reserved by cc": (4, 0, None, None, ""),
        "cc by general public lİcense": (4, 0, None, None, ""),
        "": (0, 0, None, None, ""),
        None: (0, 0, None, None, ""),
        "cc by " * 20_000: (40_000, 20_000, 0, 39_998, "cc-by"),
    }
    rows = list(enumerate(expected))
    docs_df = documents(
        spark,
        [*rows, rows[1], (None, "CC BY")],
        "words",
        "word",
        "score",
        "label",
        "position",
    )
    results = scan_licenses(docs_df).collect()
    assert len(results) == len(expected) + 1
    assert {row.doc_id: row[1:6] for row in results} == {
        **dict(enumerate(expected.values())),
        None: expected["CC BY"],
    }


def test_detects_every_notice_within_surrounding_text(spark):
    results = index_by_id(
        scan_licenses(
            documents(
                spark,
                [
                    f"{generate_text(30, 1)} {text} {generate_text(9, 2)}"
                    for _, text in NOTICES
                ],
            )
        )
    )
    for doc_id, (label, _) in enumerate(NOTICES):
        assert (30, label, 1.0) in results[doc_id].matches
        assert set(results[doc_id].base_labels.split(",")) - {""} <= set(
            results[doc_id].labels.split(",")
        )


def test_fuzzy_notice_match_requires_key_phrases(spark):
    texts = [
        MIT_LICENSE_TEXT.replace("any person", "every user"),
        MIT_LICENSE_TEXT.removeprefix("Permission is "),
        MIT_LICENSE_TEXT.replace("without restriction", "with restriction"),
        f"{generate_text(4, 1)} free of charge {generate_text(20, 2)} without restriction",
        "Licensed under the Apache License, Version 1.1",
    ]
    results = index_by_id(scan_licenses(documents(spark, texts)))
    assert [results[doc_id].labels for doc_id in range(5)] == ["mit", "mit", "", "", ""]
    assert 0.7 < results[0].score < 1
    assert results[2].score == 0


def test_rare_words_have_higher_weight_than_common_words(spark):
    texts = ["x rare key", "common x key", *["common"] * 30]
    results = index_by_id(
        scan_licenses(
            documents(spark, texts), {}, [("own", "common rare [key]")], min_score=0.1
        )
    )
    assert results[0].score > results[1].score > 0


def test_handles_empty_input_and_rejects_empty_template(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(documents(spark, []), {"blank": "..."})


def test_report_matches_sql_and_uses_no_python_udfs(spark, sample_dir):
    report_df = queries.license_report(spark, sample_dir)
    assert_matches_sql(report_df, sample_dir, queries_sql.LICENSE_PHRASES)
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        marker in plan for marker in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
