"""Tests for benchmark contamination detection. The questions in this module are synthetic."""

import random
import re

import pyarrow.parquet as pq

from hallwatch.llm import queries
from hallwatch.llm.decontamination import (
    MatchSettings,
    find_contamination,
    find_leaked_documents,
)
from tests.llm.support import index_by_id, documents, generate_text
from tests.support import table

QUESTION_TEMPLATE = "{} walks {} {} to visit {}, and {} brings {} cakes. If {} then walks {} {} back, how far has {} gone?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", "she", "four", "Alice", 3, "miles", "Alice"
)
PASSAGE = generate_text(40, "passage")


def benchmark(spark, rows):
    return table(spark, "item_id bigint, text string", rows)


def verdicts(spark, texts, items):
    padded_texts = [
        f"{generate_text(20, i)}. {text} {generate_text(20, f'after {i}')}"
        for i, text in enumerate(texts)
    ]
    results = index_by_id(
        find_contamination(
            documents(spark, padded_texts), benchmark(spark, list(enumerate(items)))
        )
    )
    return [
        (results[doc_id].item_ids, results[doc_id].reparameterized)
        for doc_id in range(len(texts))
    ]


def test_detects_verbatim_and_reparameterized_items(spark):
    expected = {
        BENCHMARK_ITEM: ([0], False),
        BENCHMARK_ITEM.upper().replace(", ", " —\n"): ([0], False),
        BENCHMARK_ITEM.title(): ([0], False),
        QUESTION_TEMPLATE.format(
            "Émile",
            "1,2.5",
            "km",
            "Mary Ann",
            "he",
            12,
            "Émile",
            "1,2.5",
            "km",
            "Émile",
        ): ([0], True),
        QUESTION_TEMPLATE.format(
            "Tom", 7, "km", "Eve", "he", 2, "Eve", 9, "meters", "Joe"
        ): ([], False),
        QUESTION_TEMPLATE.format(
            "Tom", 7, "km", "Tom", "he", 2, "Tom", 7, "km", "Tom"
        ): ([], False),
        "Alice walks 3 miles to school, and Bob brings four cakes.": ([], False),
        " ".join(PASSAGE.split()[5:18]): ([1], False),
        " ".join(PASSAGE.split()[5:17]): ([], False),
        " ".join([*PASSAGE.split()[:9], "inserted", *PASSAGE.split()[9:18]]): (
            [1],
            False,
        ),
        f"{PASSAGE} {BENCHMARK_ITEM}": ([0, 1], False),
        "which planet has the shortest year": ([2], False),
        "yes": ([], False),
        "天地玄黄宇宙洪荒日月盈昃辰宿列张": ([4], False),
        "; ".join(map(str, range(100, 120))): ([], False),
    }
    items = [
        BENCHMARK_ITEM,
        PASSAGE,
        "Which planet has the shortest year?",
        "Yes",
        "玄黄宇宙洪荒，日月盈昃辰宿",
        "1; " * 20,
    ]
    assert dict(zip(expected, verdicts(spark, list(expected), items))) == expected


def test_detects_reparameterized_questions_with_little_fixed_text(spark):
    items = [
        "Tom drives 60 miles per hour for 3 hours. How far does he go?",
        "What is the mean of 1 kg, 2 kg, 3 kg, 4 kg, 5 kg, 6 kg, 7 kg, 8 kg?",
        "Tom ran 1 mile, 2 miles and 3 miles; Bob swam 4 miles, 5 miles or 6 miles.",
    ]
    expected = {
        "Ann drives 45 km per hour for 2 hours. How far does she go?": ([0], True),
        "What is the mean of 9 g, 8 g, 7 g, 6 g, 5 g, 4 g, 3 g, 2 g?": ([1], True),
        "Eve ran 7 km, 8 km and 9 km; Ann swam 1 km, 2 km or 3 km.": ([2], True),
        "A table of 9 g, 8 g, 7 g, 6 g, 5 g, 4 g, 3 g, 2 g": ([], False),
    }
    assert dict(zip(expected, verdicts(spark, list(expected), items))) == expected


def test_shared_text_matches_every_item_containing_it(spark):
    instruction = generate_text(15, "instruction")
    items = [
        f"{instruction} {generate_text(30 - (item_id == 7), f'item {item_id}')}"
        for item_id in range(200)
    ]
    texts = [instruction, items[120], " ".join(instruction.split()[:12])]
    assert verdicts(spark, texts, items) == [
        (list(range(200)), False),
        (list(range(200)), False),
        ([], False),
    ]


def test_reports_all_items_in_large_template_group(spark):
    variants = [
        QUESTION_TEMPLATE.format(
            "Ann", n, "km", "Tom", "she", 50 + n, "Ann", n, "km", "Ann"
        )
        for n in range(17)
    ]
    results = verdicts(
        spark, [BENCHMARK_ITEM, variants[0], PASSAGE], variants + [PASSAGE] * 17
    )
    assert results == [
        (list(range(17)), True),
        (list(range(17)), True),
        (list(range(17, 34)), False),
    ]


def test_matching_on_representative_items_does_not_change_results(spark):
    rng = random.Random(4)

    def make_question():
        walker, host, return_walker, final_name = rng.choices(
            ["Ann", "Tom", "Eve"], [6, 1, 1], k=4
        )
        out_km, cakes, return_km = rng.choices(range(3), k=3)
        return QUESTION_TEMPLATE.format(
            walker,
            out_km,
            "km",
            host,
            "she",
            cakes,
            return_walker,
            return_km,
            "km",
            final_name,
        )

    def make_passage():
        return " ".join(
            generate_text(5 + seed, seed) for seed in rng.sample(range(6), 3)
        )

    items_df = benchmark(
        spark,
        list(
            enumerate(make_text() for make_text in [make_question, make_passage] * 25)
        ),
    )
    docs_df = documents(
        spark, [make_text() for make_text in [make_question, make_passage] * 40]
    )
    actual, expected = (
        index_by_id(find_contamination(docs_df, items_df, MatchSettings(crowd=limit)))
        for limit in (2, 50)
    )
    assert {
        doc_id: (row.contaminated, row.coverage) for doc_id, row in actual.items()
    } == {doc_id: (row.contaminated, row.coverage) for doc_id, row in expected.items()}
    assert {row.contaminated for row in expected.values()} == {False, True}
    pairs = [
        {(doc_id, item_id) for doc_id, row in rows.items() for item_id in row.item_ids}
        for rows in (actual, expected)
    ]
    assert pairs[0] == pairs[1]
    assert actual == expected
    assert set(
        index_by_id(find_leaked_documents(docs_df, items_df, MatchSettings(crowd=2)))
    ) == {doc_id for doc_id, _ in pairs[1]}


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (3, f"{generate_text(150_000, 1)} {PASSAGE}"),
    ]
    split_passage_rows = [
        (4, " ".join(PASSAGE.split()[:7])),
        (5, " ".join(PASSAGE.split()[7:14])),
    ]
    docs_df = documents(
        spark, rows + split_passage_rows, "id", "hash", "item_id", "coverage"
    ).coalesce(1)
    items_df = benchmark(
        spark,
        [
            (7, BENCHMARK_ITEM),
            (7, BENCHMARK_ITEM),
            (8, BENCHMARK_ITEM),
            (9, PASSAGE),
            (10, None),
            (11, ""),
            (None, PASSAGE),
        ],
    )
    results = {
        row.doc_id: row[1:4] for row in find_contamination(docs_df, items_df).collect()
    }
    assert results == {
        **dict.fromkeys([0, 1, 4, 5], (False, [], 0)),
        2: (True, [7, 8], 1),
        3: (True, [9], 1),
    }
    assert (
        find_contamination(docs_df, items_df.limit(0))
        .filter("NOT contaminated")
        .count()
        == 6
    )
    assert find_contamination(docs_df.limit(0), items_df).collect() == []


def test_sample_report_matches_brute_force_13_gram_search(spark, sample_dir):
    def read_ngrams(table_name):
        for row_id, text, *_ in zip(
            *pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pydict().values()
        ):
            words = re.findall(r"\w+", text.lower())
            yield row_id, {
                tuple(words[start : start + 13]) for start in range(len(words) - 12)
            }

    benchmark_ngrams = set().union(*dict(read_ngrams("benchmark")).values())
    expected = {
        doc_id: bool(ngrams & benchmark_ngrams)
        for doc_id, ngrams in read_ngrams("documents")
    }
    assert any(expected.values())
    assert (
        dict(
            queries.contamination_report(spark, sample_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
