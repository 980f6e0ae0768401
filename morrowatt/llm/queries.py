"""Queries that run each operator on a full sample table, reducing long outputs to digests.

Each query takes a SparkSession and the directory containing `documents`, `pages` and `embeddings`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.llm.curve_search import nearest_neighbours
from morrowatt.llm.exact_search import top_inner_products
from morrowatt.llm.language import extract_declared_language, identify_languages
from morrowatt.llm.line_dedup import dedup_lines
from morrowatt.llm.main_text import extract_main_text, fit_token_weights
from morrowatt.llm.near_duplicates import NearDuplicateSettings, cluster_near_duplicates
from morrowatt.llm.packing import pack_documents
from morrowatt.llm.secret_model import fit_randomness_model, build_training_samples
from morrowatt.llm.secret_scan import PATTERN_KINDS, find_secrets
from morrowatt.llm.sentence_pieces import decode_ids, encode_texts, load_model
from morrowatt.llm.trigrams import fit_trigram_model

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# Vectors whose id is a multiple of this are used as search queries.
QUERY_STRIDE = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 2,048-token training sequences."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(WORD_TOKENIZER)
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five integer inner products for each query vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors
    )


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours for each query vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page. Each row has a doc_id or a page_id.

    Pages are classified by their main text, URL and the language declared in their markup.
    Documents are classified by their text and source; `lang` is used only as a training label.
    """
    documents = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages")
    annotated_pages = pages.select(
        "page_id", "url", extract_declared_language("html").alias("declared"), "html"
    )
    texts = documents.selectExpr("doc_id", "source AS url", "text").unionByName(
        extract_main_text(annotated_pages, fit_token_weights(pages)),
        allowMissingColumns=True,
    )
    model = fit_trigram_model(documents)
    return identify_languages(texts, model, ("doc_id", "page_id"), "url", "declared")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, fit_token_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of regex-matched secrets, plus all secret spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned_df = find_secrets(
        documents, fit_randomness_model(build_training_samples(documents))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = load_model(get_tokenizer_path(PIECE_TOKENIZER))
    encoded_df = encode_texts(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), model
    )
    return decode_ids(encoded_df, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def word_pair_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over two-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(documents, NearDuplicateSettings(shingle_words=2))


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines duplicated from an earlier document, and hash the remaining text."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(dropped.of) AS n_lines",
        "bigint(size(dropped.lines)) AS n_dropped",
        "sha2(coalesce(text, ''), 256) AS kept_sha256",
    )
