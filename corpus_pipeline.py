"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema and keep `n_chars` up to date.
Rows with the same doc_id are treated as one document and are kept or dropped together.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.llm.expressions import unique_column_name
from morrowatt.llm.joins import anti_join_by_id
from morrowatt.llm.language import identify_languages
from morrowatt.llm.line_dedup import dedup_lines
from morrowatt.llm.near_duplicates import cluster_near_duplicates
from morrowatt.llm.packing import pack_documents
from morrowatt.llm.queries import WORD_TOKENIZER, read_table, get_tokenizer_path
from morrowatt.llm.secret_model import fit_randomness_model, build_training_samples
from morrowatt.llm.secret_scan import mask_secrets
from morrowatt.llm.trigrams import fit_trigram_model
from morrowatt.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an unknown or low-confidence language, including null and empty texts.

    The model is trained on the labelled documents in `sf_dir`. `source` is used as the host and
    `lang` as the declared language; either may be null. Rows with a null doc_id are dropped.
    """
    model = fit_trigram_model(read_table(spark, sf_dir, "documents"))
    predictions_df = identify_languages(docs, model, address="source", declared="lang")
    return anti_join_by_id(
        docs.filter("doc_id IS NOT NULL"), predictions_df.filter("NOT accepted")
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and drop documents that become blank as a result.

    A shared line is kept in its first document. Already null or blank texts pass through unchanged.
    """
    dropped_col = unique_column_name(docs, "dropped")
    deduped_df = dedup_lines(docs, dropped_col)
    became_blank = (F.size(F.col(dropped_col)["lines"]) > 0) & ~F.col("text").rlike(
        r"\S"
    )
    return _recompute_n_chars(
        deduped_df.filter(~F.coalesce(became_blank, F.lit(False))).drop(dropped_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% five-word shingle overlap).

    Blank documents are always kept.
    """
    return anti_join_by_id(docs, cluster_near_duplicates(docs).filter("NOT kept"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all detected secrets. No documents are dropped, and null texts remain null."""
    return _recompute_n_chars(
        mask_secrets(docs, fit_randomness_model(build_training_samples(docs)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. A null or empty text counts as one token."""
    return pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
