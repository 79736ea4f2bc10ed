"""Corpus pipeline that filters, deduplicates, redacts, mixes and tokenizes raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage
and ``sf_dir`` is the directory containing the corpus tables. All stages except the last preserve
their input columns, and all of them accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from pricewright.llm.jaccard_join import drop_near_duplicates
from pricewright.llm.mixing import mix_sources
from pricewright.llm.queries import (
    SOURCE_WEIGHTS,
    learn_quality_filter,
    read_corpus_table,
    read_documents,
)
from pricewright.llm.secret_scan import redact_secrets
from pricewright.llm.sentence_pieces import encode_pieces
from pricewright.llm.staging import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the base quality rules and those learned from ``labels``. Drops null and blank text."""
    return learn_quality_filter(docs, read_corpus_table(spark, sf_dir, "labels")).keep(
        docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping one row per cluster (the smallest id)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. Rows with no secrets or null text are unchanged."""
    return redact_secrets(docs, length="n_chars")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to their target weights. A document appears up to 3 times with the same id."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text of every row, including duplicates, with token ids. Null text yields null ids."""
    return encode_pieces(docs).select(
        "doc_id", "lang", "source", "n_tokens", "round_trips", "token_ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("mix_sources", mix_to_weights),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each output as Parquet in the shared directory and reading it back."""
    docs = read_documents(spark, sf_dir)
    for name, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir), name)
    return docs
