"""Exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (SIGMOD 2018).

Shingles are sorted by ascending corpus frequency. Two sets that meet the similarity threshold share at least two
shingles in their *prefixes*, roughly the rarest quarter of each set. Small (*light*) sets enumerate the two-element
subsets of their prefixes and use them as join keys. Large (*heavy*) sets would produce too many subsets, so they
probe the posting lists of their prefix shingles instead. The size threshold between the two is chosen to minimize
estimated cost. Every candidate pair is then verified against the full texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import InvalidRequestError
from loadbay.llm.common.arrays import (
    to_list_array,
    unique_hashes,
    run_ids,
    run_positions,
    run_sums,
    count_values,
)
from loadbay.llm.common.blocks import DocumentBlock, BlockStore, decode_message_values
from loadbay.llm.common.columns import document_id, document_text
from loadbay.llm.common.components import connected_components
from loadbay.llm.common.groups import filter_multi_family_buckets, with_group_summary
from loadbay.llm.common.staging import LARGE_BINARY_WRITE_OPTIONS, staged
from loadbay.llm.common.tasks import map_batches
from loadbay.llm.common.words import TokenizedTexts, ngram_keys
from loadbay.storage import shared_scratch

SUBSET_SIZE = 2
# A shingle in more texts than this may indicate a large near-duplicate group, which is clustered before the join.
_FREQUENT_SHINGLE_THRESHOLD = 8
# Relative cost of a subset: it is shuffled this many times, while a scanned posting is only compared within a join.
_SUBSET_COST = 4
# Posting lists are scanned in chunks of roughly this many entries.
_POSTING_CHUNK_SIZE = 1024
_SHINGLE_SET_DDL = "digest binary, size long, n_shared long, prefix array<long>, n_rare long, words string"


@dataclass(frozen=True)
class Similarity:
    """Match criterion: a Jaccard similarity of at least ``percent`` between sets of ``shingle_words``-word shingles."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise InvalidRequestError(
                "a shingle needs at least one word, and the similarity must be 1 to 100 percent"
            )

    def allows(self, max_overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of these sizes can meet the threshold with at most ``max_overlap`` shared shingles."""
        return F.least(max_overlap, size, other_size) * (
            100 + self.percent
        ) >= self.percent * (size + other_size)


def link_similar_documents(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    largest_light: int | None = None,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Each document is represented by the distinct shingles of its full ``text``, with A-Z lowercased. A text shorter
    than the shingle length is a single shingle. A text that is null or has no words matches nothing, including
    other empty texts. Ids are only labels: repeated rows match like any other duplicates, and a row with a null id
    can match but never supplies a component's id. Other columns are ignored. Empty input returns an empty DataFrame.

    The components are exact. ``largest_light`` overrides the cost-based size threshold and affects only performance.
    Already connected pairs are skipped, so a near-duplicate group costs about one comparison per member.
    Use :func:`find_similar_pairs` to get the individual pairs.
    """
    clusters = _cluster_texts(documents, similarity, largest_light)
    clustered_docs = staged(
        documents.select(document_id(), _text_digest())
        .join(clusters, "digest")
        .drop("digest")
    )
    return with_group_summary(clustered_docs, "component", "doc_id").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "IF(size = 0, doc_id, group_least) AS component_id",
    )


def find_similar_pairs(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    largest_light: int | None = None,
) -> DataFrame:
    """Return one row per pair of similar texts: ``doc_id``, ``other_id`` and ``n_links``.

    Matching follows :func:`link_similar_documents`. Rows with identical text are represented by their smallest id,
    and each pair lists the smaller id first (nulls last). ``n_links`` is the number of row pairs that a text pair
    represents. A text that occurs in multiple rows is also paired with itself, so ``n_links`` sums to the total
    number of matching row pairs.

    No pairs are skipped, so runtime and output size are quadratic in the distinct texts of a near-duplicate group.
    """
    with shared_scratch(documents.sparkSession, "jaccard") as scratch_dir:
        sets = _build_shingle_sets(documents, similarity, scratch_dir)
        eligible = sets.filter(F.size("prefix") > 0)
        candidates = _find_candidate_pairs(
            eligible.withColumn("family", F.col("node")),
            similarity,
            largest_light,
            scratch_dir,
        )
        edges = staged(_verified(candidates, eligible, similarity), scratch_dir)

        by_digest = documents.select(document_id(), _text_digest()).groupBy("digest")
        text_stats = by_digest.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows")
        )
        texts = staged(
            text_stats.join(sets.filter("size > 0"), "digest").select(
                "node", "doc_id", "n_rows"
            ),
            scratch_dir,
        )
        edges_with_ids = edges.join(texts, "node").join(
            texts.toDF("other", "other_id", "n_others"), "other"
        )
        cross_pairs = edges_with_ids.selectExpr(
            "least(doc_id, other_id) AS doc_id",
            "IF(doc_id IS NULL OR other_id IS NULL, NULL, greatest(doc_id, other_id)) AS other_id",
            "n_rows * n_others AS n_links",
        )
        self_pairs = texts.filter("n_rows > 1").selectExpr(
            "doc_id", "doc_id AS other_id", "n_rows * (n_rows - 1) DIV 2"
        )
        return staged(cross_pairs.union(self_pairs))


def drop_near_copies(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each :func:`link_similar_documents` component.

    All columns are preserved. Null ids sort last, and exactly one row is kept on a tie. Texts with no words match
    nothing and are all kept. Only ids and digests are staged; the result reads the full rows from ``documents``.
    """
    clusters = _cluster_texts(documents, similarity, None).filter("size > 0")
    member = F.struct(
        F.col("doc_id").isNull().alias("unnumbered"), document_id(), _text_digest()
    ).alias("member")
    rows = documents.select(member, F.struct("*").alias("document"))
    members = (
        rows.groupBy("member")
        .agg(F.count("*").alias("n_rows"))
        .join(clusters, F.expr("member.digest = digest"))
    )
    ranked = with_group_summary(
        staged(members.select("component", "member", "n_rows")), "component", "member"
    )
    keep_flags = ranked.selectExpr("member", "n_rows", "member = group_least AS stays")
    duplicates = staged(keep_flags.filter("NOT stays OR n_rows > 1"))
    deduped_ties = (
        rows.join(duplicates.filter("stays"), "member", "left_semi")
        .groupBy("member")
        .agg(F.first("document"))
    )
    return (
        rows.join(duplicates, "member", "left_anti")
        .union(deduped_ties)
        .select("document.*")
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(document_text(), 256)).alias("digest")


def _cluster_texts(
    documents: DataFrame, similarity: Similarity, largest_light: int | None
) -> DataFrame:
    """Return the ``digest``, ``size`` and ``component`` of each distinct text."""
    with shared_scratch(documents.sparkSession, "jaccard") as scratch_dir:
        sets = _build_shingle_sets(documents, similarity, scratch_dir)
        eligible = sets.filter(F.size("prefix") > 0)
        seed_edges = _verified(
            _pair_with_representatives(eligible, similarity), eligible, similarity
        )
        preclusters = connected_components(seed_edges, scratch_dir)

        with_families = eligible.join(preclusters, "node", "left").withColumn(
            "family", F.coalesce("component", "node")
        )
        candidates = _find_candidate_pairs(
            with_families, similarity, largest_light, scratch_dir
        )

        components = connected_components(
            _verified(candidates, eligible, similarity).union(preclusters), scratch_dir
        )
        clustered = sets.join(components, "node", "left")
        return staged(
            clustered.select(
                "digest", "size", F.coalesce("component", "node").alias("component")
            )
        )


def _find_candidate_pairs(
    sets: DataFrame, similarity: Similarity, largest_light: int | None, scratch_dir: str
) -> DataFrame:
    """Return candidate (``node``, ``other``) pairs, including every match between sets with a different ``family``."""
    postings = _build_postings(sets).select("node", "family", "size", "bucket", "rest")
    postings = staged(
        filter_multi_family_buckets(
            _apply_positional_filter(postings, similarity, scratch_dir), scratch_dir
        ),
        scratch_dir,
    )
    if largest_light is None:
        largest_light = choose_size_threshold(postings)
    entries = _build_subset_entries(postings, largest_light).union(
        _build_inverted_lists(postings, similarity, largest_light)
    )
    return _find_overlapping_pairs(
        staged(
            filter_multi_family_buckets(staged(entries, scratch_dir), scratch_dir),
            scratch_dir,
        ),
        similarity,
    )


def _build_shingle_sets(
    documents: DataFrame, similarity: Similarity, scratch_dir: str
) -> DataFrame:
    """Build a shingle set and ``node`` id per distinct text. Each task drops exact duplicates before the shuffle."""
    texts = (
        documents.select(document_text().alias("text"))
        .distinct()
        .select(_text_digest(), "text")
    )
    with shared_scratch(documents.sparkSession, "shingles") as counts_dir:
        blocks = BlockStore.store(texts, counts_dir)
        counts = staged(
            blocks.count(lambda words: _compute_shingles(words, similarity)[0]),
            counts_dir,
            LARGE_BINARY_WRITE_OPTIONS,
        )
        sets = blocks.with_answers(
            counts, partial(_compute_set_prefixes, similarity), _SHINGLE_SET_DDL
        )
        return staged(
            sets.withColumn("node", F.monotonically_increasing_id()), scratch_dir
        )


def _compute_shingles(
    words: TokenizedTexts, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, their ranks among all distinct hashes, and the count per text."""
    positions = run_positions(words.lengths)
    text_ids = run_ids(words.lengths)
    is_shingle_end = (positions >= similarity.shingle_words - 1) | (
        positions == words.lengths[text_ids] - 1
    )
    keys = unique_hashes(
        ngram_keys(words.keys(), positions, similarity.shingle_words)[-1][
            is_shingle_end
        ]
    )
    packed_pairs, _ = count_values(text_ids[is_shingle_end] << 32 | keys.inverse)
    ranks = packed_pairs & 0xFFFFFFFF
    return (
        keys.values[ranks],
        ranks,
        np.bincount(packed_pairs >> 32, minlength=len(words.lengths)),
    )


def _compute_set_prefixes(
    similarity: Similarity, block: DocumentBlock, answers: pa.Table
) -> pa.Table:
    """Compute each text's prefix, keeping only shingles that also occur in other texts.

    The first ``n_rare`` prefix shingles occur in at most ``_FREQUENT_SHINGLE_THRESHOLD`` texts. Most texts have too
    many unique shingles to match anything, so they get an empty prefix and are excluded from the join.
    """
    keys, ranks, sizes = _compute_shingles(block.words, similarity)
    counts = decode_message_values(answers, "count")[ranks]
    n_shared = run_sums(counts > 1, sizes)
    min_overlap = (sizes * similarity.percent + 99) // 100
    eligible = (sizes > 0) & (n_shared >= min_overlap)
    prefix_lengths = (
        np.minimum(n_shared - min_overlap + SUBSET_SIZE, n_shared) * eligible
    )

    shared_idx = np.flatnonzero((counts > 1) & np.repeat(eligible, sizes))
    # The sort is stable and each text's keys are ascending, so frequency ties are broken by key in every text.
    sorted_idx = shared_idx[
        np.lexsort((counts[shared_idx], run_ids(sizes)[shared_idx]))
    ]
    prefix_idx = sorted_idx[
        run_positions(n_shared * eligible)
        < np.repeat(prefix_lengths, n_shared * eligible)
    ]
    return pa.table(
        {
            "digest": block.rows["digest"],
            "size": sizes,
            "n_shared": n_shared,
            "prefix": to_list_array(keys[prefix_idx].view(np.int64), prefix_lengths),
            "n_rare": run_sums(
                counts[prefix_idx] <= _FREQUENT_SHINGLE_THRESHOLD, prefix_lengths
            ),
            "words": block.words.joined(eligible),
        }
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    """Explode each prefix into one posting per shingle.

    ``bucket`` is the shingle hash, ``place`` its position, and ``rest`` the set's shingle count from that position on.
    """
    exploded = (
        sets.drop("words")
        .select("*", F.posexplode("prefix").alias("place", "bucket"))
        .drop("prefix")
    )
    return exploded.withColumn("rest", F.col("n_shared") - F.col("place"))


def _pair_with_representatives(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each set in a frequent shingle's posting list with that list's representative.

    The representative is the set with the lowest fraction of shingles that occur in no other text.
    """
    member = F.struct(F.expr("1 - n_shared / size AS own_share"), "node", "size").alias(
        "member"
    )
    postings = with_group_summary(
        _build_postings(sets).filter("place >= n_rare").select("bucket", member),
        "bucket",
        "member",
    )
    size = F.col("member.size")
    representative_size = F.col("group_least.size")
    pairs = postings.filter(similarity.allows(size, size, representative_size)).select(
        "member.node", "group_least.node"
    )
    return pairs.toDF("node", "other").filter("node != other").distinct()


def _apply_positional_filter(
    postings: DataFrame, similarity: Similarity, scratch_dir: str
) -> DataFrame:
    """Keep postings in multi-family buckets that have enough remaining shingles to match the bucket's smallest set.

    Texts that narrowly fail to match a near-duplicate group have its shingles too late in their prefixes.
    Pruning those postings here avoids comparing the texts with every member of the group.
    """
    is_mixed = (F.min("family") != F.max("family")).alias("is_mixed")
    bucket_stats = (
        postings.groupBy("bucket")
        .agg(F.min("size").alias("smallest"), is_mixed)
        .filter("is_mixed")
    )
    max_overlap = F.col("rest") + SUBSET_SIZE - 1
    size_sum = F.col("size") + F.col("smallest")
    can_match = (
        max_overlap * (100 + similarity.percent) >= similarity.percent * size_sum
    )
    return staged(
        postings.join(staged(bucket_stats, scratch_dir), "bucket")
        .filter(can_match)
        .select(*postings.columns),
        scratch_dir,
    )


def choose_size_threshold(postings: DataFrame) -> int:
    """Return the set size threshold with the lowest estimated total cost.

    Sets up to this size enumerate subsets, and larger sets scan posting lists. Sizes are binned on a log scale
    with base 1.2, so fewer than 256 rows are collected to the driver.
    """
    scan_cost = F.col("bucket_size") - F.expr("IF(family = main_family, main_size, 1)")
    sets = postings.groupBy("node", "size").agg(
        F.count("*").alias("n_keys"), F.sum(scan_cost).alias("n_scanned")
    )
    n_subsets = F.lit(1.0)
    for i in range(SUBSET_SIZE):
        n_subsets = n_subsets * (F.col("n_keys") - i) / (i + 1)
    size_bins = sets.groupBy(F.floor(F.log(1.2, "size")).alias("class"))
    extra_cost = F.sum(_SUBSET_COST * n_subsets - F.col("n_scanned"))
    bin_costs = sorted(size_bins.agg(F.max("size"), extra_cost).drop("class").collect())
    cumulative_costs = accumulate([cost for _, cost in bin_costs], initial=0)
    return min(
        zip(cumulative_costs, [0, *[size for size, _ in bin_costs]], strict=True)
    )[1]


def _build_subset_entries(postings: DataFrame, largest_light: int) -> DataFrame:
    """Build one entry per subset of each light set's prefix. A match counts as ``SUBSET_SIZE`` shared shingles."""
    light_sets = postings.filter(F.col("size") <= largest_light).groupBy(
        "node", "family", "size"
    )
    subsets = light_sets.agg(
        F.sort_array(F.collect_list(F.struct("rest", "bucket")), asc=False).alias(
            "later"
        )
    )
    subsets = subsets.withColumn("bucket", F.lit(0))
    for _ in range(SUBSET_SIZE):
        subsets = subsets.select("*", F.posexplode("later")).selectExpr(
            "node",
            "family",
            "size",
            "xxhash64(bucket, col.bucket) AS bucket",
            "col.rest",
            "slice(later, pos + 2, size(later)) AS later",
        )
    return subsets.drop("later").withColumns(
        {"worth": F.lit(SUBSET_SIZE), "seeks": F.lit(True)}
    )


def _build_inverted_lists(
    postings: DataFrame, similarity: Similarity, largest_light: int
) -> DataFrame:
    """Build the inverted index entries, with ``seeks`` flagging the sets that probe the index.

    Heavy sets probe for matches. Light sets that could match a probing set are indexed but do not probe.
    Tiny sets, which can match on fewer than ``SUBSET_SIZE`` shared shingles, must also probe and need only one hit.
    """
    size, percent = F.col("size"), similarity.percent
    max_tiny_size = (SUBSET_SIZE - 1) * 100 // percent
    can_match_probe = (size * 100 > percent * largest_light) | (
        size * percent <= 100 * max_tiny_size
    )
    weight = F.when(size <= max_tiny_size, SUBSET_SIZE).otherwise(1)
    is_probe = (size > largest_light) | (size <= max_tiny_size)
    return postings.filter(can_match_probe).select(
        "node", "family", "size", "bucket", "rest", weight, is_probe
    )


def _find_overlapping_pairs(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """Return cross-family pairs that have enough prefix overlap and pass the positional filter.

    A bucket's main family is excluded from the probe side, so the join never generates pairs within that family.
    """
    n_chunks = F.ceil(F.col("bucket_size") / _POSTING_CHUNK_SIZE)
    salted = entries.withColumn("piece", F.pmod(F.xxhash64("node"), n_chunks))
    probes = entries.filter("family != main_family").withColumn(
        "piece", F.explode(F.sequence(F.lit(0), n_chunks - 1))
    )
    max_overlap = F.least("one.rest", "other.rest") + SUBSET_SIZE - 1
    matches = (
        probes.alias("one")
        .join(salted.alias("other").hint("merge"), ["bucket", "piece"])
        .filter("one.family != other.family AND (one.seeks OR other.seeks)")
        .filter("one.node < other.node OR other.family = other.main_family")
        .filter(similarity.allows(max_overlap, F.col("one.size"), F.col("other.size")))
        .selectExpr(
            "greatest(one.node, other.node) AS node",
            "least(one.node, other.node) AS other",
            "greatest(one.worth, other.worth) AS worth",
        )
    )
    pairs = matches.groupBy("node", "other").agg(F.sum("worth").alias("in_common"))
    return pairs.filter(F.col("in_common") >= SUBSET_SIZE).drop("in_common")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the (``node``, ``other``) pairs that meet the Jaccard threshold, comparing words rather than hashes."""

    def verify_batches(batches: Iterator[pa.Table]) -> Iterator[pa.Table]:
        @lru_cache(maxsize=2)
        def get_shingles(text: str) -> set[tuple[str, ...]]:
            words = text.split(" ")
            return set(
                zip(
                    *[
                        words[offset:]
                        for offset in range(min(similarity.shingle_words, len(words)))
                    ]
                )
            )

        def is_similar(text: str, other_text: str) -> bool:
            left = get_shingles(text)
            right = get_shingles(other_text)
            overlap = len(left & right)
            return 100 * overlap >= similarity.percent * (
                len(left) + len(right) - overlap
            )

        for batch in batches:
            is_match = list(
                map(
                    is_similar,
                    batch["words"].to_pylist(),
                    batch["other_words"].to_pylist(),
                )
            )
            yield batch.select(["node", "other"]).filter(is_match)

    # Force a sort-merge join: near-duplicates compress so well that on-disk size is a poor basis for a broadcast.
    # Join the representatives last, when rows are wide enough for Spark to detect and split a skewed partition.
    texts = sets.select("node", "words").hint("merge")
    with_texts = pairs.join(texts, "node").join(
        texts.toDF("other", "other_words"), "other"
    )
    return map_batches(with_texts, verify_batches, "node long, other long")
