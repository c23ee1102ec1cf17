"""Turn raw documents into token IDs for training: quality filtering, exact and near dedup, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and uses only ``docs``. All stages except the last preserve the
input columns, regardless of their names. Null text is treated as empty, all other columns are nullable,
text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm import QualityClassifier, drop_exact_copies, drop_near_copies
from loadbay.llm.common.staging import write_table
from loadbay.llm.queries import read_corpus_table, standard_byte_bpe, build_standard_mix
from loadbay.storage import join_path, new_work_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``docs``, dropping texts with no words. Duplicates score the same."""
    return QualityClassifier.train(docs).keep_good(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ID (nulls last)."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by shingle similarity and keep the row with the smallest ID in each (nulls last)."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix. Each row appears at most twice, and texts with no words are dropped."""
    return build_standard_mix(docs).apply(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return ``doc_id``, ``source``, ``n_tokens`` and ``token_ids``."""
    encoded_df = standard_byte_bpe().encode(docs)
    return encoded_df.select(
        "doc_id",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, writing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    work_dir = new_work_path(spark, "pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), join_path(work_dir, name))
    return docs
