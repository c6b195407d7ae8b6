"""Queries that run each corpus operator with production parameters on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.llm.decontamination import find_contamination
from hallwatch.llm.embedding_dedup import cluster_similar_vectors
from hallwatch.llm.jaccard_join import cluster_similar_documents
from hallwatch.llm.language_model import score_texts
from hallwatch.llm.licenses import scan_licenses
from hallwatch.llm.main_text import main_text
from hallwatch.llm.mixing import mix_sources, compute_tempered_shares
from hallwatch.llm.quality import QualityModel, fit_quality_model
from hallwatch.llm.repeated_passages import remove_repeated_passages
from hallwatch.llm.tables import read_table
from hallwatch.llm.warc import find_captures, read_records, write_archive
from hallwatch.runtime import create_scratch_dir

QUALITY_CUTOFF = 0.3


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, how many bytes are removed as duplicates of earlier documents and a digest of the rest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors at cosine similarity >= 0.95 and return each one's link count, component and ``kept`` flag."""
    return cluster_similar_vectors(read_table(spark, data_dir, "embeddings"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license phrases and notices found in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("matches")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on six of seven corpus folds."""
    return score_texts(
        read_table(spark, data_dir, "documents"), ~_in_fold(2, 7)
    ).selectExpr(
        "doc_id",
        "NOT learned AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = read_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_similar_documents(read_table(spark, data_dir, "documents"))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on four of five label folds, with a text size bucket as the only metadata."""
    size_bucket = F.floor(F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + 1))
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return fit_quality_model(
        read_table(spark, data_dir, "documents"), train_labels, [size_bucket]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it is in the held-out fold."""
    scores = read_table(spark, data_dir, "documents").select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        quality_model(spark, data_dir).score().alias("score"),
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= QUALITY_CUTOFF).cast("int")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, with their comma-separated ids and single-item overlap."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.withColumn(
        "item_ids", F.concat_ws(",", F.col("item_ids").cast("array<string>"))
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in a mix that weights sources by the square root of their document count."""
    documents = read_table(spark, data_dir, "documents")
    return mix_sources(documents, compute_tempered_shares(documents))


def archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, look up their URLs in the index, and summarize the records read back."""
    pages = read_table(spark, data_dir, "pages")
    output_dir = archive_dir or create_scratch_dir(spark, "archive")
    write_archive(pages, output_dir)
    return read_records(find_captures(pages, output_dir), output_dir).selectExpr(
        "page_id",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )
