"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate and mix sources.

Each stage takes a session, the previous stage's output, and the corpus directory, which contains the tables
``documents``, ``labels`` and ``benchmark``. Documents require ``doc_id``, ``text`` and ``source``; other columns are
passed through. Null text is treated as empty, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallwatch.llm.decontamination import find_leaked_documents
from hallwatch.llm.jaccard_join import cluster_similar_documents
from hallwatch.llm.mixing import mix_sources, compute_tempered_shares
from hallwatch.llm.queries import QUALITY_CUTOFF, quality_model
from hallwatch.llm.repeated_passages import remove_repeated_passages
from hallwatch.llm.tables import in_steps, read_table
from hallwatch.runtime import materialize
from hallwatch.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality classifier. Rows are scored independently; without labels, all are kept."""
    return docs.filter(quality_model(spark, sf_dir).score() >= QUALITY_CUTOFF)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Also deduplicate by id and drop rows with a null id."""
    duplicate_ids = materialize(
        cluster_similar_documents(docs).filter("NOT kept").select("doc_id")
    )
    retained = docs.filter("doc_id IS NOT NULL").join(duplicate_ids, "doc_id", "anti")
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    )
    return (
        retained.select(F.struct(docs["*"]).alias("row"), row_num.alias("number"))
        .filter("number = 1")
        .select("row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur under a lower id and update ``n_chars``. Drop documents this leaves blank."""
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.size("removed_spans") == 0
    updated = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    output_rows = F.when(is_unchanged, F.array("row")).when(
        F.col("kept_text").rlike(r"\S"), F.array(updated)
    )
    return deduped.select(F.inline(output_rows))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for any ``doc_id`` whose text contains a benchmark item."""
    leaked = find_leaked_documents(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaked, docs.doc_id == leaked.doc_id, "anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select the largest mix that weights each source by the square root of its size.

    Sort by ``mix_slot`` and ``mix_place`` to get the training order. These columns and ``target_weight`` overwrite
    any input columns with the same names.
    """
    schedule = mix_sources(docs, compute_tempered_shares(docs)).filter("in_mix")
    mix_order = schedule.selectExpr(
        "doc_id", "target_weight", "slot AS mix_slot", "place AS mix_place"
    )
    return docs.drop(*mix_order.columns[1:]).join(mix_order, "doc_id")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with in_steps(spark) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output_dir",
        help="a new folder for the mix, as Parquet files in training order",
    )
    options = parser.parse_args()
    run(build_session(), options.corpus_dir).orderBy(
        "mix_slot", "mix_place"
    ).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
