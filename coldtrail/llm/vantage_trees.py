"""Cosine nearest-neighbour search with one vantage-point tree per shard (Yianilos, 1993).

Trees use the Euclidean distance between unit vectors, which ranks neighbours the same way as cosine similarity and
satisfies the triangle inequality. A subtree is pruned when ``relaxation`` times its distance lower bound exceeds the
distance to the current k-th neighbour. A factor of 1 gives an exact search; with a larger factor, each returned
neighbour is at most that many times as far away as the true neighbour of the same rank.

Rows are hash-partitioned into shards by id, so clustered vectors do not cause skew. Queries are partitioned the same
way into blocks, which are written to shared storage. Each task loads one tree and streams all query blocks through
it, so the index is read once regardless of the number of queries. The index is a plain table and stays on the cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldtrail.llm.arrays import mix
from coldtrail.sources.files import Files
from coldtrail.workspace import materialize, create_scratch_folder

# The square root halves the precision of near-zero distances, so pruning bounds allow for this much error.
_DISTANCE_TOLERANCE = 1e-6
_NO_NEIGHBOUR = np.iinfo(np.int64).max


@dataclass(frozen=True)
class VantageTrees:
    """Sharded index. ``nodes`` has one row per vector, with its ``shard``, preorder ``slot`` and ``radius``.

    A subtree is a contiguous range of slots: the vantage point, then the nearer half of the remaining vectors (within
    the radius), then the farther half. Ranges of at most ``leaf_size`` slots are searched by brute force.
    """

    nodes: DataFrame
    n_shards: int
    leaf_size: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        shard_rows: int = 8192,
        leaf_size: int = 64,
    ) -> "VantageTrees":
        """Index all valid rows in shards of about ``shard_rows`` rows.

        Rows are skipped if the id is null or the vector is null, all zeros, or contains null or non-finite values.
        Duplicate ids are resolved by keeping the lexicographically smallest vector.
        """
        valid_df = _select_valid_vectors(vectors, id_col, vector_col)
        n_shards = max(math.ceil(vectors.count() / shard_rows), 1)

        def index_shard(shard: pa.Table) -> pa.Table:
            order, radii = _build_tree(
                *_to_scaled_matrix(shard), shard["id"].to_numpy(), leaf_size
            )
            return (
                shard.take(order)
                .append_column("slot", [np.arange(len(order))])
                .append_column("radius", [radii])
            )

        shards = valid_df.withColumn(
            "shard", F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")
        )
        schema = "id BIGINT, vector ARRAY<DOUBLE>, dimensions INT, shard INT, slot BIGINT, radius DOUBLE"
        return cls(
            materialize(
                shards.groupBy("shard", "dimensions").applyInArrow(index_shard, schema)
            ),
            n_shards,
            leaf_size,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        relaxation: float = 1.0,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        exclude_own_id: bool = True,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``neighbour_id`` and cosine ``score``.

        Ties go to the lower id. Only vectors with the query's dimensionality are candidates; if there are fewer than
        ``k``, all are returned. Queries that :meth:`build` would skip as invalid produce no rows.
        """
        if k < 1 or relaxation < 1:
            raise ValueError("k and relaxation must be 1 or more")
        leaf_size = self.leaf_size
        n_blocks = max(math.ceil(queries.count() / block_rows), 1)
        scratch_uri = create_scratch_folder(queries.sparkSession).uri

        def write_query_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
            with pa.ipc.new_stream(
                sink := pa.BufferOutputStream(), block.schema
            ) as writer:
                writer.write(block)
            Files(scratch_uri).write("{}/{}".format(*key), sink.getvalue())
            return pa.table({"rows": [len(block)]})

        def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree = pa.Table.from_batches(batches).sort_by("slot")
            files = Files(scratch_uri)
            for name, _ in files.listing(str(tree["dimensions"][0])):
                block = pa.ipc.open_stream(files.read(name)).read_all()
                top_k = _TopKNeighbours(block["id"].to_numpy(), k, exclude_own_id)
                _search_tree(tree, block, top_k, leaf_size, relaxation)
                yield from top_k.table().to_batches()

        blocks = _select_valid_vectors(queries, id_col, vector_col).withColumn(
            "block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))
        )
        blocks.groupBy("dimensions", "block").applyInArrow(
            write_query_block, "rows BIGINT"
        ).count()
        trees = self.nodes.repartition(self.n_shards, "shard", "dimensions").groupBy(
            "shard", "dimensions"
        )
        candidates = trees.applyInArrow(
            search_shard, "query_id BIGINT, neighbour_id BIGINT, score DOUBLE"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "neighbour_id", "score"
        ).where(F.col("rank") <= k)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).cast("array<double>").alias("v"),
    )
    is_finite = "forall(v, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    valid_df = df.where(f"id IS NOT NULL AND {is_finite} AND exists(v, x -> x <> 0)")
    return (
        valid_df.groupBy("id")
        .agg(F.min("v").alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )


def _to_scaled_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms. Scaling each by a power of two avoids overflow and preserves cosines."""
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
    return vectors, np.sqrt(np.einsum("nd,nd->n", vectors, vectors))


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _child_ranges(start: int, end: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + end + 2) // 2
    return (start + 1, middle), (middle, end)


def _build_tree(
    vectors: np.ndarray, norms: np.ndarray, ids: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in preorder and each slot's radius. Vantage points are chosen by id hash."""
    unit_vectors = vectors / norms[:, None]
    id_hashes = mix(ids)
    order = np.arange(len(ids))
    radii = np.zeros(len(ids))
    stack = [(0, len(ids))]
    while stack:
        start, end = stack.pop()
        if end - start > leaf_size:
            members = order[start:end][np.argsort(id_hashes[order[start:end]])]
            distances = _cosine_to_distance(
                unit_vectors[members[1:]] @ unit_vectors[members[0]]
            )
            distance_order, (inner, outer) = np.argsort(
                distances, kind="stable"
            ), _child_ranges(start, end)
            order[start], order[start + 1 : end] = (
                members[0],
                members[1:][distance_order],
            )
            radii[start] = distances[distance_order[inner[1] - inner[0] - 1]]
            stack += [inner, outer]
    return order, radii


class _TopKNeighbours:
    """Running top ``k`` neighbours for each query in a block, nearest first."""

    def __init__(self, query_ids: np.ndarray, k: int, exclude_own_id: bool):
        self._query_ids = query_ids
        self._exclude_own_id = exclude_own_id
        self._scores = np.full((len(query_ids), k), -np.inf)
        self._ids = np.full((len(query_ids), k), _NO_NEIGHBOUR)

    def reach(self, query_indices: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the distance to its current k-th neighbour."""
        return _cosine_to_distance(self._scores[query_indices, -1])

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        if self._exclude_own_id:
            scores = np.where(
                self._query_ids[query_indices, None] == ids, -np.inf, scores
            )
        can_improve = scores.max(1) >= self._scores[query_indices, -1]
        query_indices = query_indices[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self._ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._scores[query_indices], scores])
        top_indices = np.lexsort([ids, -scores])[:, : self._ids.shape[1]]
        self._ids[query_indices] = np.take_along_axis(ids, top_indices, 1)
        self._scores[query_indices] = np.take_along_axis(scores, top_indices, 1)

    def table(self) -> pa.Table:
        is_filled = self._scores > -np.inf
        query_ids = np.repeat(self._query_ids, is_filled.sum(1))
        return pa.table(
            {
                "query_id": query_ids,
                "neighbour_id": self._ids[is_filled],
                "score": self._scores[is_filled],
            }
        )


def _search_tree(
    tree: pa.Table,
    block: pa.Table,
    top_k: _TopKNeighbours,
    leaf_size: int,
    relaxation: float,
) -> None:
    """Traverse the tree with all queries at once, in two passes.

    The first pass descends to each query's own leaf to get a tight search radius early. The second visits all other
    nodes within that radius. Each node is therefore visited at most twice, regardless of the number of queries.
    """
    (vectors, norms), (query_vectors, query_norms) = _to_scaled_matrix(
        tree
    ), _to_scaled_matrix(block)
    ids = tree["id"].to_numpy()
    radii = tree["radius"].to_numpy()

    def visit(
        start: int,
        end: int,
        query_indices: np.ndarray,
        on_descent_path: np.ndarray,
        first_pass: bool,
    ) -> None:
        if start == end or not len(query_indices):
            return
        is_leaf = end - start <= leaf_size
        unvisited = on_descent_path == first_pass
        slots = slice(start, end if is_leaf else start + 1)
        # Unlike a BLAS product, einsum rounds independently of matrix position, so identical vectors tie exactly.
        dot_products = np.einsum(
            "qd,nd->qn", query_vectors[query_indices], vectors[slots]
        )
        cosines = dot_products / (query_norms[query_indices, None] * norms[slots])
        top_k.offer(query_indices[unvisited], ids[slots], cosines[unvisited])
        if is_leaf:
            return
        signed_margin = _cosine_to_distance(cosines[:, 0]) - radii[start]
        for child_range, contains_query in zip(
            _child_ranges(start, end), (signed_margin <= 0, signed_margin > 0)
        ):
            within_radius = relaxation * (
                np.abs(signed_margin) - _DISTANCE_TOLERANCE
            ) <= top_k.reach(query_indices)
            should_visit = (
                contains_query if first_pass else contains_query | within_radius
            )
            visit(
                *child_range,
                query_indices[should_visit],
                (on_descent_path & contains_query)[should_visit],
                first_pass,
            )

    for first_pass in (True, False):
        visit(
            0, len(tree), np.arange(len(block)), np.ones(len(block), bool), first_pass
        )
