"""Group near-duplicate vectors with a forest of random-projection spill trees (Dasgupta and Sinha, 2013).

Each tree recursively splits a label's vectors with random hyperplanes through their mean. A vector
close to a hyperplane is assigned to both sides. Vectors that share a leaf are compared exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import (
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    splitmix64,
    union_sets,
)
from skytally.llm.frames import with_group_totals
from skytally.llm.text import let
from skytally.operators.components import connected_components
from skytally.operators.joins import LookupTable
from skytally.session import materialize, ship_module_to_executors

ship_module_to_executors(__name__)

_NUM_PROJECTIONS = 1024
_ROUTING_BATCH_SIZE = 1024
# Components are summed in fixed point at this precision, so that means do not depend on summation order.
_MEAN_PRECISION = 2.0**-20


@dataclass(frozen=True)
class ForestConfig:
    """Similarity search settings. Increasing `trees` or `spill` improves recall at a higher cost.

    `spill` is the half-width of the overlap, in standard deviations of the difference between the projections
    of two vectors at the similarity threshold. Tree depth targets `leaf_size` vectors per leaf, excluding
    spill. A task compares at most two blocks of about `block_size` vectors at a time.
    """

    trees: int = 8
    leaf_size: int = 256
    spill: float = 0.4
    block_size: int = 1024
    seed: int = 0


def embedding_groups(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.93,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Group near-duplicates, returning `(vec_id, n_links, component_id, kept)` per row `(vec_id, embedding, label)`.

    Vectors with the same label and dimension are linked if they share a leaf and their double-precision cosine
    similarity is at least `min_cosine`. `n_links` counts the other directly linked rows, `component_id` is the
    smallest id in the connected component, and the row with that id is `kept`. Every tree indexes every vector,
    and leaves of any size are compared exhaustively. Only counts and spanning links are emitted, never all pairs.

    A vector has no links if its label is null, or if it is null, empty, zero or has a null or non-finite
    component. Otherwise exact duplicates always link, including duplicate rows. A row with a null id can link,
    but never provides the component id and is never kept. Other columns are ignored.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1.")
    df = vectors.select(
        "vec_id",
        "label",
        F.when(F.col("label").isNotNull(), _valid_vector_or_null("embedding")).alias(
            "vector"
        ),
    )
    digest = F.struct(
        F.xxhash64("label", "vector").alias("high"),
        F.xxhash64("vector", "label").alias("low"),
    )
    df = df.withColumn("digest", F.when(F.col("vector").isNotNull(), digest))
    blocking_key = F.xxhash64("label", F.size("vector"))
    nodes = (
        df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.first(blocking_key).alias("family"),
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
        )
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    indexed_nodes = materialize(_assign_leaves(nodes, forest, min_cosine))
    links = materialize(_find_links(indexed_nodes, forest, min_cosine))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    node_results = (
        nodes.join(degrees, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + zeroifnull(links) AS n_links",
            "coalesce(component, node) AS component",
        )
    )

    members = materialize(
        df.select("vec_id", "digest").join(node_results, "digest", "left")
    )
    return with_group_totals(
        members, "component", F.min("vec_id").alias("smallest")
    ).selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(smallest, vec_id), false) AS kept",
    )


def _valid_vector_or_null(column: str) -> Column:
    is_finite = F.forall(column, lambda value: F.abs(value) < math.inf)
    return F.when(is_finite & F.exists(column, lambda value: value != 0), F.col(column))


def _l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length, first dividing by its largest absolute value to avoid overflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda denominator: F.transform(
                values, lambda value: F.try_divide(value, denominator)
            ),
        )

    scaled = divide(
        vector, F.greatest(F.array_max(vector), -F.array_min(vector)).cast("double")
    )
    return let(scaled, lambda values: divide(values, F.sqrt(_dot(values, values))))


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _compute_centroids(df: DataFrame, key: str) -> DataFrame:
    """Return the row count (`members`) and the `mean` of the normalized vectors for each key."""
    grouped = df.select(
        key, F.posexplode(_l2_normalize(F.col("vector"))).alias("axis", "value")
    ).groupBy(key, "axis")
    total = F.sum((F.col("value") / _MEAN_PRECISION).cast("long"))
    axis_means = grouped.agg(
        F.count("*").alias("members"),
        (total * _MEAN_PRECISION / F.count("*")).alias("value"),
    )
    mean = F.sort_array(F.collect_list(F.struct("axis", "value")))["value"]
    return axis_means.groupBy(key).agg(
        F.max("members").alias("members"), mean.alias("mean")
    )


def _to_normalized_matrix(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_leaves(
    nodes: DataFrame, forest: ForestConfig, min_cosine: float
) -> DataFrame:
    """Add each vector's `leaves`. Hyperplanes are derived from tree node hashes, so the trees are never stored."""
    margin = forest.spill * math.sqrt(2 - 2 * min_cosine)

    def find_leaves(
        blocking_keys: pa.Array, sizes: pa.Array, means: pa.Array, vectors: pa.Array
    ) -> pa.Array:
        keys = blocking_keys.to_numpy()
        depths = (
            np.ceil(np.log2(sizes.to_numpy() / forest.leaf_size))
            .clip(0)
            .astype(np.int64)
        )
        dims = np.diff(list_offsets(vectors))
        row_indices = []
        leaves = []
        for dim in np.unique(dims):
            directions = np.random.default_rng(forest.seed).standard_normal(
                (dim, _NUM_PROJECTIONS)
            )
            dim_rows = np.flatnonzero(dims == dim)
            for rows in np.split(
                dim_rows, range(_ROUTING_BATCH_SIZE, len(dim_rows), _ROUTING_BATCH_SIZE)
            ):
                centered = _to_normalized_matrix(vectors.take(rows)) - means.take(
                    rows
                ).flatten().to_numpy().reshape(-1, dim)
                roots = splitmix64(keys[rows, None] + np.arange(forest.trees))
                batch_indices, leaf_ids = _traverse_trees(
                    centered @ directions, roots, depths[rows], margin
                )
                row_indices.append(rows[batch_indices])
                leaves.append(leaf_ids)
        row_indices = np.concatenate(row_indices)
        leaves = np.concatenate(leaves)
        return to_list_array(
            leaves[np.argsort(row_indices)].view(np.int64),
            lengths_to_offsets(np.bincount(row_indices)),
        )

    with_centroids = LookupTable(
        materialize(_compute_centroids(nodes, "family")), ["family"]
    ).attach(nodes)
    leaves = F.arrow_udf(find_leaves, "array<long>")(
        "family", "members", "mean", "vector"
    )
    return with_centroids.select("node", "copies", "vector", leaves.alias("leaves"))


def _traverse_trees(
    projections: np.ndarray, roots: np.ndarray, depths: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and leaf id of every leaf assignment, given one root per vector and tree."""
    rows = np.repeat(np.arange(len(roots)), roots.shape[1])
    tree_nodes = roots.ravel()
    for level in range(depths.max()):
        projection = projections[rows, tree_nodes % _NUM_PROJECTIONS]
        is_internal = depths[rows] > level
        left = is_internal & (projection <= margin)
        right = is_internal & (projection > -margin)
        rows = np.concatenate([rows[~is_internal], rows[left], rows[right]])
        tree_nodes = np.concatenate(
            [
                tree_nodes[~is_internal],
                splitmix64(tree_nodes[left]),
                splitmix64(~tree_nodes[right]),
            ]
        )
    return rows, tree_nodes


def _find_links(nodes: DataFrame, forest: ForestConfig, min_cosine: float) -> DataFrame:
    """Return rows `(node, links, root)`, each with a node's partial link count and a node in the same component.

    Hyperplanes cannot split a dense cluster of near-duplicates. In an oversized leaf, the vectors within half the
    threshold angle of the centroid therefore form a ball. They all link by the triangle inequality, so they are
    counted without being compared. The leaf's remaining comparisons are split into tiles of two blocks.
    """
    leaf_members = nodes.withColumn("leaf", F.explode("leaves"))
    oversized_leaves = materialize(
        leaf_members.groupBy("leaf")
        .count()
        .filter(F.col("count") > forest.block_size)
        .select("leaf")
    )
    if oversized_leaves.isEmpty():
        single_tile = {
            "ball": F.col("node"),
            "block": F.lit(0),
            "low": F.lit(0),
            "high": F.lit(0),
        }
        return _compare_within_tiles(leaf_members.withColumns(single_tile), min_cosine)

    oversized_lookup = LookupTable(oversized_leaves, ["leaf"])
    balls = materialize(
        _assign_balls(oversized_lookup.attach(leaf_members, "left_semi"), min_cosine)
    )
    with_totals = with_group_totals(
        balls, "ball", F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    intra_ball_links = with_totals.selectExpr("node", "total - copies AS links", "root")

    nodes = nodes.join(balls.drop("copies"), "node", "left").withColumn(
        "ball", F.coalesce("ball", "node")
    )
    leaf_members = materialize(nodes).withColumn("leaf", F.explode("leaves"))
    tiles = _assign_tiles(
        leaf_members,
        oversized_lookup.attach(leaf_members, "left_semi"),
        forest.block_size,
    )
    return _compare_within_tiles(tiles, min_cosine).unionByName(intra_ball_links)


def _assign_balls(oversized_leaf_members: DataFrame, min_cosine: float) -> DataFrame:
    """Return `(node, copies, ball)` for nodes near an oversized leaf's centroid, choosing the largest matching leaf."""
    centroids = _compute_centroids(oversized_leaf_members, "leaf").select(
        "leaf", "members", _l2_normalize(F.col("mean")).alias("centre")
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    candidates = LookupTable(materialize(centroids), ["leaf"]).attach(
        oversized_leaf_members
    )
    candidates = candidates.filter(
        _dot(_l2_normalize(F.col("vector")), F.col("centre")) >= half_angle_cosine
    )
    return candidates.groupBy("node", "copies").agg(
        F.max(F.struct("members", "leaf"))["leaf"].alias("ball")
    )


def _assign_tiles(
    leaf_members: DataFrame, oversized_leaf_members: DataFrame, block_size: int
) -> DataFrame:
    """Hash each leaf's members into blocks, and replicate each block to its tiles `(low, high)`.

    The blocks of a leaf's largest ball are numbered last and paired only with blocks outside that ball.
    """
    ball_sizes = oversized_leaf_members.groupBy("leaf", "ball").count()
    layouts = ball_sizes.groupBy("leaf").agg(
        F.sum("count").alias("all"), F.max(F.struct("count", "ball")).alias("core")
    )
    layouts = layouts.selectExpr(
        "leaf",
        "core.ball AS core",
        f"ceil(core.count / {block_size}) AS core_blocks",
        f"ceil((all - core.count) / {block_size}) AS other_blocks",
    )
    with_layout = (
        LookupTable(materialize(layouts), ["leaf"])
        .attach(leaf_members)
        .fillna({"core_blocks": 0, "other_blocks": 1})
    )
    in_core = F.col("ball") == F.col("core")
    other_blocks = F.col("other_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(in_core, other_blocks + F.pmod(node_hash, "core_blocks")).otherwise(
        F.pmod(node_hash, other_blocks)
    )
    num_partners = F.when(in_core, other_blocks).otherwise(
        other_blocks + F.col("core_blocks")
    )
    paired = with_layout.filter(other_blocks > 0).withColumn("block", block)
    paired = paired.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    return paired.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _compare_within_tiles(tiles: DataFrame, min_cosine: float) -> DataFrame:
    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        leaf, low, high = (part.as_py() for part in key)
        nodes, copies, balls, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "ball", "block")
        )
        unit_vectors = _to_normalized_matrix(tile["vector"].combine_chunks())
        left_idx = np.flatnonzero(blocks == low)
        right_idx = np.flatnonzero(blocks == high)
        adjacency = (
            unit_vectors[left_idx] @ unit_vectors[right_idx].T >= min_cosine
        ) & (balls[left_idx, None] != balls[right_idx])
        if low == high:
            adjacency = np.triu(adjacency)
        rows = adjacency.any(axis=1)
        columns = adjacency.any(axis=0)
        left_idx = left_idx[rows]
        right_idx = right_idx[columns]
        adjacency = adjacency[np.ix_(rows, columns)]
        adjacency &= ~_shares_earlier_leaf(
            tile["leaves"].combine_chunks(), left_idx, right_idx, leaf
        )

        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        link_counts[left_idx] += adjacency @ copies[right_idx]
        link_counts[right_idx] += copies[left_idx] @ adjacency
        rows, columns = np.nonzero(adjacency)
        union_sets(roots, left_idx[rows], right_idx[columns])
        return pa.table(
            {"node": nodes, "links": link_counts, "root": nodes[roots]}
        ).filter(link_counts > 0)

    tiles = tiles.select(
        "leaf", "low", "high", "block", "node", "copies", "ball", "vector", "leaves"
    )
    return tiles.groupBy("leaf", "low", "high").applyInArrow(
        compare_tile, "node long, links long, root long"
    )


def _shares_earlier_leaf(
    leaves: pa.Array, left_idx: np.ndarray, right_idx: np.ndarray, leaf: int
) -> np.ndarray:
    """Return a mask of the pairs that also share a leaf with a lower id. Pairs are counted only in the lowest one."""
    leaf_lists = leaves.take(np.concatenate([left_idx, right_idx]))
    leaf_ids = leaf_lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(leaf_lists)), np.diff(list_offsets(leaf_lists)))
    earlier_leaves, columns = np.unique(leaf_ids[leaf_ids < leaf], return_inverse=True)
    membership = np.zeros((len(leaf_lists), len(earlier_leaves)), np.float32)
    membership[rows[leaf_ids < leaf], columns] = 1
    return membership[: len(left_idx)] @ membership[len(left_idx) :].T > 0
