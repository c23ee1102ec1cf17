"""Find near-duplicate embeddings with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, a cosine similarity threshold is equivalent to a Euclidean radius. Each hash table quantises a few
Gaussian projections, so similar vectors often share a bucket and others rarely do. Candidate pairs in a bucket are
verified by exact cosine similarity. Pairs are never emitted: for each vector, a task outputs a link count and one
edge to its connected component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import InvalidRequestError
from loadbay.frames import union_all
from loadbay.llm.common.arrays import to_list_array, find_run_starts, mix64
from loadbay.llm.common.components import connected_components
from loadbay.llm.common.groups import filter_multi_family_buckets, with_group_summary
from loadbay.llm.common.staging import staged
from loadbay.llm.common.tasks import map_batches, map_values
from loadbay.storage import shared_scratch

# Target number of unrelated vectors per bucket. A cosine check is far cheaper than shuffling a vector.
_FALSE_POSITIVES_PER_BUCKET = 128
_MIN_PROJECTIONS = 5
# If more vectors than this collide in all three tables of a cell, they are checked as one near-duplicate group.
_DENSE_CELL_THRESHOLD = 16
_TABLES_PER_CELL = 3


@dataclass(frozen=True)
class StableHashing:
    """``n_tables`` LSH functions, each combining ``n_projections`` values of floor((dot(a, v) + b) / width)."""

    n_projections: int
    n_tables: int
    width: float
    seed: int = 0

    @classmethod
    def tuned(
        cls, threshold: float, n_vectors: int, miss_rate: float = 1e-4
    ) -> StableHashing:
        """Tune for small buckets over ``n_vectors`` and a false negative rate of ``miss_rate`` at the threshold."""
        radius = math.sqrt(2 - 2 * threshold)
        width = 4 * radius
        p_near = _collision_probability(width / radius)
        p_far = _collision_probability(width / math.sqrt(2))
        required_projections = math.log(
            max(n_vectors, 1) / _FALSE_POSITIVES_PER_BUCKET
        ) / -math.log(p_far)
        n_projections = max(math.ceil(required_projections), _MIN_PROJECTIONS)
        return cls(
            n_projections,
            math.ceil(math.log(miss_rate) / math.log1p(-(p_near**n_projections))),
            width,
        )

    def codes(self, vectors: pa.Array, tables: slice = slice(None)) -> pa.Array:
        """Return each vector's 64-bit hash codes, one per selected table."""
        sizes = vectors.value_lengths().to_numpy()
        n_codes = len(range(self.n_tables)[tables])
        codes = np.zeros((len(vectors), n_codes), np.int64)
        for size in np.unique(sizes):
            codes[sizes == size] = self.unit_codes(
                _l2_normalise_rows(vectors.filter(sizes == size)), tables
            )
        return to_list_array(codes.ravel(), np.full(len(vectors), n_codes))

    def unit_codes(self, unit_vectors: np.ndarray, tables: slice) -> np.ndarray:
        """Return the :meth:`codes` of L2-normalised row vectors as a matrix."""
        unit_vectors, code = _quantise(unit_vectors), np.uint64(unit_vectors.shape[1])
        for directions, offsets in _generate_projections(self, unit_vectors.shape[1]):
            bins = np.floor(
                unit_vectors @ directions[:, tables] / self.width + offsets[tables]
            )
            code = mix64(code + bins.astype(np.int64).view(np.uint64))
        return code.view(np.int64)


@lru_cache(maxsize=4)
def _generate_projections(
    hashing: StableHashing, size: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Generate a random direction and offset for each projection in every table."""
    rng = np.random.default_rng([hashing.seed, size])
    return [
        (
            _quantise(rng.standard_normal((size, hashing.n_tables))),
            rng.random(hashing.n_tables),
        )
        for _ in range(hashing.n_projections)
    ]


def _quantise(values: np.ndarray) -> np.ndarray:
    """Round to 20 fractional bits so that dot products are exact and hash codes do not depend on batching."""
    return np.round(values * 2**20) / 2**20


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide in one projection, where ``ratio`` is width / distance."""
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


def _l2_normalise_rows(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to L2-normalised float64 rows, scaling first to avoid overflow and underflow."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def link_near_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    *,
    hashing: StableHashing | None = None,
    tile_rows: int = 512,
    values_per_pass: int = 1_000_000_000,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` values have a cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in the connected component) and ``kept`` (whether the two ids are equal).
    There are no false positives. The default false negative rate is 1 in 10,000 at the threshold and lower above it.

    Rows are never linked if the label is null, or the vector is null, empty, zero or has a null or non-finite
    element. Vectors of different lengths are not linked. Ids do not affect matching: repeated rows link like any
    other duplicates, and a row with a null id can link but is never kept. Other columns are ignored. Empty input
    produces empty output.

    Identical vectors are hashed once, links within tight clusters are counted without pairwise comparison, and
    other large buckets are compared in tiles of about ``tile_rows`` by ``tile_rows``. Each vector is shuffled once
    per hash table, so tables are processed in passes that each release their shuffle files. A pass covers as many
    tables as fit in ``values_per_pass`` shuffled vector elements, and at least one. Neither setting affects the result.
    """
    if not 0 < threshold < 1:
        raise InvalidRequestError("the cosine threshold must lie between 0 and 1")
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    ).eqNullSafe(True)
    df = embeddings.select(
        F.col("vec_id").cast("long"), "label", "embedding", is_valid.alias("usable")
    )

    with shared_scratch(embeddings.sparkSession, "vectors") as scratch_dir:
        points = staged(_deduplicate_points(df.filter("usable")), scratch_dir)
        label_stats = points.groupBy("label").agg(
            F.count("*").alias("size"), F.sum(F.size("embedding")).alias("n_values")
        )
        max_label_size, n_values = label_stats.agg(
            F.max("size"), F.sum("n_values")
        ).first()
        hashing = hashing or StableHashing.tuned(threshold, max_label_size or 0)
        points = staged(
            _with_families(points, hashing, threshold, scratch_dir), scratch_dir
        )

        tables_per_pass = max(values_per_pass // (n_values or 1), 1)
        matches = union_all(
            staged(
                _compare_within_buckets(
                    points,
                    hashing,
                    slice(start, start + tables_per_pass),
                    threshold,
                    tile_rows,
                    scratch_dir,
                ),
                scratch_dir,
            )
            for start in range(0, hashing.n_tables, tables_per_pass)
        )
        results = staged(_resolve_components(points, matches, scratch_dir), scratch_dir)
        valid_df = (
            df.filter("usable")
            .join(results, ["label", "embedding"])
            .select("vec_id", "n_links", "component_id")
        )
        invalid_df = df.filter("NOT usable").selectExpr("vec_id", "0L", "vec_id")
        return staged(
            valid_df.union(invalid_df).withColumn(
                "kept", F.expr("(vec_id = component_id) <=> true")
            )
        )


def _deduplicate_points(df: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct label and vector, with its row count (``copies``) and ``least_id``."""
    points = df.groupBy("label", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )
    return points.withColumn("node", F.monotonically_increasing_id())


def _with_lsh_codes(
    points: DataFrame, hashing: StableHashing, tables: slice = slice(None)
) -> DataFrame:
    codes = map_values(
        points.sparkSession,
        F.col("embedding"),
        partial(hashing.codes, tables=tables),
        "array<long>",
    )
    return points.withColumn("codes", codes)


def _with_families(
    points: DataFrame, hashing: StableHashing, threshold: float, scratch_dir: str
) -> DataFrame:
    """Add a ``family`` column identifying cliques, in which every pair is guaranteed to link. Most are singletons.

    Points in dense cells are merged into clusters. By the triangle inequality, those within half the threshold
    angle of their cluster's centroid are within the full angle of each other.
    """
    cell_starts = F.sequence(
        F.lit(1), F.lit(max(hashing.n_tables - 2, 1)), F.lit(_TABLES_PER_CELL)
    )
    cell_keys = F.transform(
        cell_starts,
        lambda table: F.xxhash64(
            "label", table, F.slice("codes", table, _TABLES_PER_CELL)
        ),
    )
    cells = staged(
        _with_lsh_codes(points, hashing).select(
            "node", F.explode_outer(cell_keys).alias("cell")
        ),
        scratch_dir,
    )
    cell_stats = cells.groupBy("cell").agg(
        F.count("*").alias("size"), F.min("node").alias("anchor")
    )
    dense_cells = staged(
        cell_stats.filter(F.col("size") > _DENSE_CELL_THRESHOLD), scratch_dir
    )
    clusters = connected_components(
        cells.join(dense_cells, "cell").select("node", "anchor"), scratch_dir
    )

    members = points.join(clusters, "node").select(
        "node", "component", _l2_normalise(F.col("embedding")).alias("unit")
    )
    members = staged(members, scratch_dir)
    sums = (
        members.select("component", F.posexplode("unit"))
        .groupBy("component", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("mean")
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    is_near_centroid = _dot_product("unit", "mean") > half_angle_cosine * F.sqrt(
        _dot_product("mean", "mean")
    )
    clique_members = (
        members.join(staged(centroids, scratch_dir), "component")
        .filter(is_near_centroid)
        .select("node", "component")
    )

    families = with_group_summary(
        staged(clique_members, scratch_dir), "component", "node"
    ).select("node", "group_least")
    return points.join(families, "node", "left").select(
        *points.columns, F.nvl("group_least", "node").alias("family")
    )


def _dot_product(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalise(vector: Column) -> Column:
    norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    return F.zip_with(
        vector,
        F.array_repeat(norm, F.size(vector)),
        lambda value, divisor: value / divisor,
    )


def _compare_within_buckets(
    points: DataFrame,
    hashing: StableHashing,
    tables: slice,
    threshold: float,
    tile_rows: int,
    scratch_dir: str,
) -> DataFrame:
    """For each tile of the selected tables, return every linked ``node``, its cross-family ``n_links`` and ``root``."""
    hashed = _with_lsh_codes(points, hashing, tables).select(
        "node", "family", "label", F.posexplode_outer("codes")
    )
    table = (F.col("pos") + tables.start).alias("table")
    entries = hashed.select(
        "node", "family", table, F.xxhash64("label", table, "col").alias("bucket")
    )
    tiles = _assign_tiles(filter_multi_family_buckets(entries, scratch_dir), tile_rows)
    tiled_points = tiles.join(
        points.select("node", "family", "copies", "embedding"), "node"
    )

    def compare_tiles(batches: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for batch in _rebatch_by_tile(batches):
            bounds = pairwise(
                np.append(find_run_starts(batch["tile"].to_numpy()), len(batch))
            )
            matches = [
                _compare_within_tile(
                    batch.slice(start, stop - start), hashing, threshold
                )
                for start, stop in bounds
            ]
            yield pa.table(
                list(np.concatenate(matches, axis=1)), ["node", "n_links", "root"]
            )

    partitioned_df = tiled_points.repartition("tile").sortWithinPartitions("tile")
    return map_batches(
        partitioned_df, compare_tiles, "node long, n_links long, root long"
    )


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Split each bucket into blocks, and replicate each entry to one ``tile`` per block it must be compared with.

    In large buckets, the main family gets its own blocks, which are not compared with each other.
    ``side`` is 0 when a block is compared with itself.
    """
    n_mixed = F.ceil((F.col("bucket_size") - F.col("main_size")) / tile_rows)
    n_main = F.when(
        F.col("bucket_size") > tile_rows, F.ceil(F.col("main_size") / tile_rows)
    ).otherwise(0)
    in_main_block = (F.col("family") == F.col("main_family")) & (n_main > 0)
    node_hash = F.xxhash64("node")
    block = F.when(in_main_block, n_mixed + F.pmod(node_hash, n_main)).otherwise(
        F.pmod(node_hash, n_mixed)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_main_block, n_mixed).otherwise(n_mixed + n_main) - 1
    )
    block_pairs = entries.select(
        "node",
        "table",
        "bucket",
        block.alias("piece"),
        F.explode(partner_blocks).alias("partner"),
    )
    return block_pairs.selectExpr(
        "node",
        "`table`",
        "xxhash64(bucket, least(piece, partner), greatest(piece, partner)) AS tile",
        "int(sign(piece - partner)) AS side",
    )


def _rebatch_by_tile(batches: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``tile`` so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, *batch.to_batches()])
        last_start = find_run_starts(rows["tile"].to_numpy())[-1]
        pending = [rows.slice(last_start)]
        if last_start:
            yield rows.slice(0, last_start)
    yield from pending


def _compare_within_tile(
    tile: pa.RecordBatch, hashing: StableHashing, threshold: float
) -> np.ndarray:
    """Return a 3 x N array of a tile's linked nodes, their link counts weighted by ``copies``, and their roots.

    A pair is counted only in the first table where it collides. Hash codes for earlier tables are recomputed
    here, for linked vectors only, because the cost of shuffling them would be quadratic in the number of tables.
    """
    side = tile["side"].to_numpy()
    family = tile["family"].to_numpy()
    unit_vectors = _l2_normalise_rows(tile["embedding"])
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    i, j = np.nonzero(unit_vectors[left] @ unit_vectors[right].T >= threshold)
    pairs = np.stack([left[i], right[j]])[:, (i < j) | (side[0] != 0)]
    pairs = pairs[:, family[pairs[0]] != family[pairs[1]]]
    if not pairs.size:
        return np.empty((3, 0), np.int64)
    linked_indexes = np.unique(pairs)
    pairs = np.searchsorted(linked_indexes, pairs)
    for earlier_codes in hashing.unit_codes(
        unit_vectors[linked_indexes], slice(tile["table"][0].as_py())
    ).T:
        pairs = pairs[:, earlier_codes[pairs[0]] != earlier_codes[pairs[1]]]
    pairs = linked_indexes[pairs]

    nodes = tile["node"].to_numpy()
    src = pairs.ravel()
    dst = pairs[::-1].ravel()
    n_links = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return np.stack([nodes, n_links, nodes[roots]])[:, n_links > 0]


def _resolve_components(
    points: DataFrame, matches: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return ``label``, ``embedding``, ``n_links`` and ``component_id`` for every point."""
    components = connected_components(
        matches.select("node", "root").union(points.select("node", "family")),
        scratch_dir,
    )
    cross_family_counts = matches.groupBy("node").agg(F.sum("n_links").alias("outside"))
    joined_df = (
        points.drop("buckets")
        .join(cross_family_counts, "node", "left")
        .join(components, "node", "left")
    )
    joined_df = staged(
        joined_df.withColumn("component", F.coalesce("component", "node")), scratch_dir
    )
    intra_family_counts = staged(
        joined_df.groupBy("family").agg((F.sum("copies") - 1).alias("inside")),
        scratch_dir,
    )
    component_ids = staged(
        joined_df.groupBy("component").agg(F.min("least_id").alias("component_id")),
        scratch_dir,
    )
    return (
        joined_df.join(intra_family_counts, "family")
        .join(component_ids, "component")
        .selectExpr(
            "label",
            "embedding",
            "inside + coalesce(outside, 0) AS n_links",
            "component_id",
        )
    )
