"""Predefined jobs over a *corpus*: a directory with the Parquet tables ``documents``, ``pages`` and ``embeddings``.

Each job applies one operator to a full table and returns one row per input row, replacing large values with digests.
The tokenizer directory defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.byte_bpe import ByteBpe
from loadbay.llm.common.tasks import map_batches
from loadbay.llm.exact_dedup import deduplicate_files
from loadbay.llm.jaccard_join import link_similar_documents
from loadbay.llm.katz import KatzModel
from loadbay.llm.mixing import Mix, plan_mix, repeating_weights
from loadbay.llm.personal_data import find_personal_data
from loadbay.llm.quality import QualityClassifier
from loadbay.llm.token_store import TokenStore
from loadbay.llm.vector_dedup import link_near_vectors
from loadbay.llm.warc import resolve_revisits, salvage_warc, write_warc
from loadbay.storage import join_path, new_work_path

_BASIC_PII_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(
    spark: SparkSession, corpus: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(join_path(corpus, f"{table_name}.parquet"))


def _get_tokenizer_path(file_name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def standard_byte_bpe(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the byte-level BPE tokenizer with a 50,000-token vocabulary."""
    return ByteBpe.from_file(
        _get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def build_standard_mix(documents: DataFrame) -> Mix:
    """Plan a mix with source weights cycling through 5, 2, 1, a budget of 1.5x the word count and at most 2 epochs."""
    return plan_mix(
        documents, repeating_weights([5, 2, 1]), budget_share=1.5, max_epochs=2
    )


def warc_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Write all pages to WARC archives and return the record that the salvage reader recovers for each page."""
    work_dir = new_work_path(spark, "warc")
    write_warc(
        read_corpus_table(spark, corpus, "pages"), join_path(work_dir, "archives")
    )
    salvage = salvage_warc(
        spark,
        join_path(work_dir, "archives"),
        join_path(work_dir, "salvage"),
        payloads=False,
    )
    records = resolve_revisits(salvage.records)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH captures AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM captures
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""


def exact_copies(spark: SparkSession, corpus: str) -> DataFrame:
    """Run streaming exact deduplication and return the duplicate group of each document."""
    groups = deduplicate_files(spark, join_path(corpus, "documents.parquet")).groups()
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM texts WINDOW copies AS (PARTITION BY text)
"""


def deduplicate_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.93, and mark each component's smallest id as kept."""
    return link_near_vectors(
        read_corpus_table(spark, corpus, "embeddings"), threshold=0.93
    )


def compute_katz_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Train a trigram model on 90% of the documents, then score all documents."""
    documents = read_corpus_table(spark, corpus)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = KatzModel.train(documents.filter(~held_out), new_work_path(spark, "katz"))
    train_tokens = F.lit(model.discounting.n_tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def export_and_summarise_tokens(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read it back and return each document's position and checksum."""
    tokenizer_path = _get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    documents = read_corpus_table(spark, corpus)
    location = new_work_path(spark, "tokens")
    TokenStore.write(documents, location, tokenizer_path, end_id=1, word_by_word=True)

    def compute_checksums(batches: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for batch in batches:
            checksums = [
                zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(
        TokenStore.open(spark, location).documents(), compute_checksums, schema
    )


def report_pii_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Count e-mail addresses, IP addresses, card numbers and phone numbers per document, and list all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_corpus_table(spark, corpus)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASIC_PII_KINDS
        ],
        F.sha2(format_spans(filter_spans(*_BASIC_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("personal_data")).alias("spans"),
    )


def near_copies(spark: SparkSession, corpus: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return link_similar_documents(read_corpus_table(spark, corpus))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own, lead(word, 4) OVER own
    ) AS shingle
    FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 4, 1)
), members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other_id) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM members) USING (doc_id) GROUP BY doc_id
"""


def byte_bpe_round_trip(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    encoded = standard_byte_bpe(tokenizer_dir).encode_and_decode(
        read_corpus_table(spark, corpus)
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def report_source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the per-document word allocation from :func:`build_standard_mix`."""
    return build_standard_mix(read_corpus_table(spark, corpus)).allocation()


def compute_quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Train the quality classifier on the unlabelled documents, and return each one's score and ``kept`` flag."""
    documents = read_corpus_table(spark, corpus)
    return (
        QualityClassifier.train(documents)
        .classify(documents)
        .select("doc_id", "quality_score", "kept")
    )
