"""Test the factorization machine against its mathematical definition and the quality classifier on held-out rows."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from hallwatch.llm import queries
from hallwatch.llm.factorization_machine import (
    FactorizationMachine,
    Features,
    TrainingSettings,
    fit_factorization_machine,
)
from hallwatch.llm.quality import fit_quality_model
from hallwatch.llm.tables import read_table
from tests.llm.support import documents, generate_text
from tests.support import table

LABELS_SCHEMA = "doc_id bigint, quality int"
ROWS = Features(
    np.array([0, 2, 3, 1, 0, 4]),
    np.array([1.0, -2.0, 0.5, 3.0, 0.3, 1.0]),
    np.array([3, 1, 2]),
)
PARAMETERS = np.random.default_rng(1).normal(size=(4, 5))


def scores(model, df):
    return dict(df.select("doc_id", model.score()).collect())


def test_linear_time_score_matches_pairwise_sum():
    for row, probability in enumerate(
        FactorizationMachine(PARAMETERS).probabilities(ROWS)
    ):
        terms = [
            PARAMETERS[:, index] * value
            for index, value in zip(*ROWS.take(np.array([row]))[:2])
        ]
        margin = sum(term[0] for term in terms) + sum(
            a[1:] @ b[1:] for a, b in itertools.combinations(terms, 2)
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_gradient_matches_finite_differences():
    labels = np.array([1.0, 0.0, 0.0])

    def log_loss(parameters):
        return -np.log(
            np.abs(1 - labels - FactorizationMachine(parameters).probabilities(ROWS))
        ).mean()

    steps = 1e-6 * np.eye(PARAMETERS.size).reshape(-1, *PARAMETERS.shape)
    numerical_gradient = [
        (log_loss(PARAMETERS + step) - log_loss(PARAMETERS - step)) / 2e-6
        for step in steps
    ]
    assert FactorizationMachine(PARAMETERS).gradient(
        ROWS, labels
    ).ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def test_sharded_training_learns_nonlinear_interaction(spark):
    train_df = spark.range(10_000).selectExpr(
        "id",
        "double(id % 2 = id DIV 2 % 2) AS label",
        "array(int(id % 2), int(2 + id DIV 2 % 2)) AS numbers",
        "array(1F, 1F) AS values",
    )
    model = fit_factorization_machine(train_df, 4, TrainingSettings(), seed=1)
    test_features = Features(
        np.array([0, 2, 1, 3, 0, 3, 1, 2]), np.ones(8), np.full(4, 2)
    )
    assert model.probabilities(test_features) == pytest.approx([1, 1, 0, 0], abs=0.05)
    assert (
        fit_factorization_machine(
            train_df.repartition(5), 4, TrainingSettings(), seed=1
        ).parameters
        == model.parameters
    ).all()


def test_classifier_uses_word_structure_and_metadata_features(spark):
    def make_row(doc_id):
        text = generate_text(60, doc_id)
        variant = doc_id % 6
        low_quality_texts = {
            0: f"{text} {'lottery jackpot casino ' * 2}",
            1: text.upper().replace(" ", "!! "),
        }
        return (
            doc_id,
            low_quality_texts.get(variant, text),
            "scan" if variant == 2 else "web",
        )

    docs_df = table(
        spark, "doc_id bigint, text string, origin string", map(make_row, range(700))
    )
    labels_df = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 6 > 2)) for doc_id in range(600)]
    )
    scores_by_id = scores(
        fit_quality_model(docs_df, labels_df, ["origin"], max_labels=400),
        docs_df.filter("doc_id >= 600"),
    )
    assert all(
        (score > 0.5) == (doc_id % 6 > 2) for doc_id, score in scores_by_id.items()
    )


def test_edge_case_rows_are_scored_and_identical_texts_score_equally(spark):
    rows = list(
        enumerate(
            [
                None,
                "",
                " ",
                "x",
                generate_text(100_000, 1),
                generate_text(30, 2),
                generate_text(30, 2),
                "#" * 9,
            ]
        )
    )
    docs_df = documents(
        spark,
        [*rows, rows[5], (5, "other"), (None, "x")],
        "label",
        "metadata",
        "quality",
        "score",
    )
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(0, 0), (3, None), (4, 1), (5, 1), (5, 1), (7, 1), (7, 0), (None, 1), (99, 0)],
    )
    scores_by_id = scores(
        fit_quality_model(docs_df, labels_df, [F.lit(None)]), documents(spark, rows)
    )
    assert all(0 <= score <= 1 for score in scores_by_id.values())
    assert scores_by_id[0] == scores_by_id[1] < 0.5 < scores_by_id[5] == scores_by_id[6]
    assert scores_by_id[7] < 0.5


def test_handles_empty_labels_and_empty_documents(spark):
    docs_df = documents(spark, ["some text"])
    assert scores(
        fit_quality_model(docs_df, table(spark, LABELS_SCHEMA, [])), docs_df
    ) == {0: 0.5}
    assert (
        scores(
            fit_quality_model(docs_df.limit(0), table(spark, LABELS_SCHEMA, [(0, 1)])),
            docs_df.limit(0),
        )
        == {}
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores_df = queries.quality_scores(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "labels")
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    recalls = (
        held_out_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.9 for _, recall in recalls)

    flipped_df = labels_df.join(scores_df, "doc_id").selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scores_df.collect()
    )
