"""Predefined corpus queries. Each applies one operator with default settings to a full table in a directory."""

import os
from dataclasses import replace
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from adfunnel.llm import (
    byte_bpe,
    collocations,
    curriculum,
    embedding_dedup,
    html_extraction,
    jaccard_join,
    language_id,
    quality,
    resampling,
    secret_scan,
    sharding,
    top_k,
    toxicity,
)
from adfunnel.llm.training import SampleSize, is_held_out, select_labelled_texts

RANK_FILE = "byte_bpe_50k.tiktoken"
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
RECORD_HEADER_BYTES = 16


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `embeddings` or `pages`."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    """Load the 50,000-token byte-level vocabulary from `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return byte_bpe.Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def train_toxicity_model(spark: SparkSession, location: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents outside the held-out fold."""
    return toxicity.fit(
        _load_training_examples(
            spark, location, "toxic", toxicity.SAMPLE_SIZE, balanced=True
        )
    )


def ngram_jaccard_join(spark: SparkSession, location: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard similarity threshold of 0.8."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, location, "documents")
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    model = quality.fit(
        _load_training_examples(spark, location, "quality", quality.SAMPLE_SIZE)
    )
    return _predict_labels(
        read_table(spark, location, "documents"),
        model.assess(col("text")).score,
        QUALITY_THRESHOLD,
    )


def embedding_near_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Return each vector's near-duplicate links, cluster and keep flag, using cosine >= 0.93 within each label."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, location, "embeddings")
    )


def html_main_text(spark: SparkSession, location: str) -> DataFrame:
    """Extract each page's main content as plain text, using a model trained on pages whose markup identifies it."""
    pages_df = read_table(spark, location, "pages")
    text = html_extraction.fit_from_markup(pages_df).main_text(col("html"))
    return pages_df.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def byte_bpe_round_trip(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = load_default_vocabulary(tokenizer_dir)
    token_ids = col("token_ids")
    return byte_bpe.encode(read_table(spark, location, "documents"), vocabulary).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2(byte_bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def curriculum_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, ordered by its first training `position`."""
    plan_df = curriculum.plan_mix(read_table(spark, location, "documents"))
    usage_columns = {
        "taken": col("size") * size("positions"),
        "position": get("positions", 0),
    }
    report_df = plan_df.select(
        "document.doc_id", "size", "source_size", "target", "positions"
    ).withColumns(usage_columns)
    return report_df.drop("positions").orderBy(asc_nulls_last("position"), "doc_id")


def language_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's predicted language, language family and held-out flag."""
    documents_df = read_table(spark, location, "documents")
    held_out = is_held_out(col("doc_id"))
    prediction = language_id.fit(documents_df.filter(~held_out)).predict(col("text"))
    return documents_df.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    ).select(
        "doc_id",
        "held_out",
        col("verdict.language").alias("lang_pred"),
        "verdict.score",
        "verdict.family",
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    score = train_toxicity_model(spark, location).score(col("text"))
    return _predict_labels(
        read_table(spark, location, "documents"), score, TOXICITY_THRESHOLD
    )


def exact_top_k(
    spark: SparkSession, location: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top `k` matches for each vector whose id is a multiple of `query_every`.

    All vectors are candidates, and their components are quantised in steps of 1/256.
    """
    embeddings_df = read_table(spark, location, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", top_k.quantise(col("embedding")).alias("vector")
    )
    return top_k.top_k(
        vectors_df.filter(col("vec_id") % query_every == 0), vectors_df, k
    )


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, with counts and a digest of the base rule matches.

    Base rules report the whole match, so an assignment's span runs from its keyword to the end of its value.
    """
    base_rules = [replace(rule, whole_match=True) for rule in secret_scan.BASE_RULES]
    base_kinds = [rule.kind for rule in base_rules]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    detected_spans = secret_scan.find_secrets(
        col("text"), [*base_rules, *secret_scan.FORMAT_RULES]
    ).alias("found")
    scanned_df = read_table(spark, location, "documents").select(
        "doc_id", detected_spans
    )
    return scanned_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def phrase_collocations(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among 2- to 4-word phrases that occur at least 30 times."""
    return collocations.mine_collocations(read_table(spark, location, "documents"))


def balanced_shards(spark: SparkSession, location: str, shards: int = 40) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shard row counts differ by at most one."""
    text = coalesce("text", lit(""))
    metadata_df = read_table(spark, location, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        xxhash64("text").alias("fingerprint"),
    )
    return sharding.assign_shards(
        metadata_df, sharding.HashRingConfig(shards), key="fingerprint"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def importance_resampling(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark, and its rank if it is in the 10% sample."""
    documents_df, target_df = (
        read_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return resampling.score_and_sample(documents_df, target_df).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def _load_training_examples(
    spark: SparkSession,
    location: str,
    label_col: str,
    sample_size: SampleSize,
    balanced: bool = False,
) -> DataFrame:
    documents_df, labels_df = (
        read_table(spark, location, name) for name in ("documents", "labels")
    )
    return select_labelled_texts(
        documents_df, labels_df, label_col, sample_size, balanced
    )


def _predict_labels(
    documents_df: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored_df = documents_df.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
