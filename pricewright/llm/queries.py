"""Predefined queries that apply each corpus operator to a full table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.embedding_dedup import link_embeddings
from pricewright.llm.jaccard_join import jaccard_join
from pricewright.llm.language_id import LanguageIdentifier
from pricewright.llm.lm_scoring import cross_entropy_difference
from pricewright.llm.mixing import plan_mix
from pricewright.llm.quality_classifier import QualityClassifier
from pricewright.llm.quality_rules import QualityFilter, QualityRuleLearner
from pricewright.llm.secret_scan import GENERIC_RULES, scan_secrets
from pricewright.llm.sentence_pieces import encode_pieces
from pricewright.operators.joins import broadcast_if_small
from pricewright.runtime import files
from pricewright.runtime.execution import repartition_if_small

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
GOOD_QUALITY_SCORE = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. A single small file is repartitioned across all cores to avoid processing it in one task."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return repartition_if_small(docs, "doc_id") if len(docs.inputFiles()) == 1 else docs


def assign_fold(key: str, n_folds: int) -> Column:
    """Return a fold number from the key's CRC32, so that any tool can reproduce the same holdout split."""
    return F.crc32(F.col(key).cast("string")) % n_folds


def learn_quality_filter(docs: DataFrame, labels: DataFrame) -> QualityFilter:
    """Fit a decision list on the documents, using a label table with ``doc_id`` and ``quality`` columns."""
    non_null_labels = broadcast_if_small(labels.select("doc_id", "quality").dropna())
    return QualityRuleLearner().fit(
        docs.select("doc_id", "text").join(non_null_labels, "doc_id")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked ``held_out`` and excluded from training."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", assign_fold("doc_id", 3) == 1
    )
    model = LanguageIdentifier().fit(docs.filter("NOT held_out"))
    return model.transform(docs).select("doc_id", "held_out", "lang_pred", "score")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, and whether they round-trip to the original text."""
    docs = read_documents(spark, data_dir)
    return encode_pieces(docs).select("doc_id", "n_tokens", "round_trips", "token_ids")


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, linking at Jaccard similarity >= 0.85 over 4-word shingles."""
    return jaccard_join(read_documents(spark, data_dir), width=4, threshold=0.85)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of each document's secrets, with counts and a digest of those matched by the generic rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, with the results of the base rules and the learned decision list."""
    docs = read_documents(spark, data_dir)
    evaluated = learn_quality_filter(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).transform(docs)
    statistics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *statistics, "base_failed", "kept", "rejected_by")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the same size as the corpus."""
    planned = plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return planned.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. A fifth are marked ``held_out`` and excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold("doc_id", 5) == 0
    model = QualityClassifier(
        read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    ).fit(docs)
    predicted = (F.col("score") >= GOOD_QUALITY_SCORE).cast("int")
    return model.transform(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def score_against_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the benchmark and corpus models; lower is closer to the benchmark."""
    return cross_entropy_difference(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and link count, linking vectors with the same label at cosine similarity >= 0.98."""
    return link_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )
