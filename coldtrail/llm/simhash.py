"""Near-duplicate detection using SimHash with deletion-variant signatures.

Fingerprints within Hamming distance ``k`` are near duplicates. When split into ``k // 2 + 1`` segments, two such
fingerprints have a segment that differs in at most one bit, so they share a variant of it with one wildcard bit.
Using fewer, longer segments produces far fewer false candidates than ``k + 1`` exact-match segments.

Buckets are never truncated, and large ones are spread across tasks. Identical fingerprints are deduplicated first.
Variants are indexed per distinct segment value, so a signature has one row on each side of the join. Fingerprints
with matching segment values are verified in tiles of bounded size, and each task emits a spanning forest of its
matches instead of every matching pair.
"""

from collections.abc import Iterator
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.batches import map_texts
from coldtrail.llm.components import connected_components, spanning_stars
from coldtrail.llm.documents import (
    DOC_KEY,
    join_results,
    select_keyed_texts,
    to_original_id,
    with_result_column,
    unique_column_name,
)
from coldtrail.workspace import materialize

BITS = 64
SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_MAX_PENDING_EDGES = 1 << 20


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a BIGINT. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with A-Z lowercased; duplicates are counted. A text shorter than
    ``shingle_words`` is a single shingle, and a text without words has fingerprint 0.
    """

    def hash_text(content: bytes) -> int:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, start, None)
                    for start in range(min(shingle_words, len(words)))
                )
            ),
        )
        votes = np.zeros(BITS, np.int64)
        for hashes in batched(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), _SHINGLE_BATCH_SIZE
        ):
            bits = np.unpackbits(
                np.array(hashes, "<u8").view(np.uint8), bitorder="little"
            ).reshape(-1, BITS)
            votes += 2 * bits.sum(0, dtype=np.uint16).astype(np.int64) - len(hashes)
        return np.packbits(votes > 0, bitorder="little").view("<i8")[0]

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.array(
                [hash_text(content) for content in texts.cast(pa.binary()).to_pylist()],
                np.int64,
            )
        )

    return map_texts(text, hash_batch, "BIGINT")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 4, tile_size: int = 1024
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as the full near-duplicate graph.

    Values in the ``fingerprint`` column must be distinct. Tasks compare two tiles of about ``tile_size`` at a time.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    masks = _segment_masks(max_distance // 2 + 1)
    segments = fingerprints.select(
        "fingerprint", F.explode(F.array(*masks)).alias("mask")
    )
    segments = segments.withColumn("value", F.expr("fingerprint & mask"))
    buckets = materialize(
        segments.groupBy("mask", "value").agg(
            F.ceil(F.count("*") / tile_size).cast("int").alias("tiles"),
            F.bit_and("fingerprint").alias("in_all"),
            F.bit_or("fingerprint").alias("in_any"),
        )
    )
    matches = materialize(_match_segment_values(buckets, max_distance))
    matched_buckets = matches.selectExpr(
        "mask", "stack(2, value, tiles, other_value, other_tiles) AS (value, tiles)"
    )
    tiles = materialize(
        segments.join(materialize(matched_buckets.distinct()), ["mask", "value"])
        .groupBy("mask", "value", F.pmod(F.hash("fingerprint"), "tiles").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    other_tiles = tiles.toDF("mask", "other_value", "other_tile", "other_members")
    tile_pairs = (
        matches.withColumn("tile", F.expr("explode(sequence(0, tiles - 1))"))
        .join(tiles, ["mask", "value", "tile"])
        .withColumn(
            "other_tile",
            F.expr(
                "explode(sequence(if(value = other_value, tile, 0), other_tiles - 1))"
            ),
        )
        .join(other_tiles, ["mask", "other_value", "other_tile"])
    )
    return _verify_candidate_pairs(
        tile_pairs.select("members", "other_members"), max_distance
    )


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "near_duplicates",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Add a struct column with each document's ``fingerprint`` and near-duplicate cluster (connected component).

    ``component_id`` is the minimum id in the cluster, or null if all its ids are null, and ``component_size`` is its
    document count. Null texts and texts without words have fingerprint 0 and are clustered like any other text.
    """
    fingerprints, clusters = _cluster_fingerprints(
        select_keyed_texts(docs, id_col, text_col), shingle_words, max_distance
    )
    results = fingerprints.join(materialize(clusters), "fingerprint")
    results = results.select(
        *DOC_KEY,
        "fingerprint",
        to_original_id("first.doc").alias("component_id"),
        "component_size",
    )
    joined, result_col = join_results(docs, id_col, text_col, results)
    return with_result_column(joined, output_col, F.col(result_col), result_col)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the minimum id per cluster (see :func:`cluster_near_duplicates`)."""
    _, clusters = _cluster_fingerprints(
        select_keyed_texts(docs, id_col, text_col), shingle_words, max_distance
    )
    joined, result_col = join_results(
        docs,
        id_col,
        text_col,
        clusters.where("fingerprint = root").select("first.*", "root"),
    )
    root_col = unique_column_name(joined, "root")
    representatives = joined.where(F.col(result_col).isNotNull()).withColumn(
        root_col, F.col(result_col)["root"]
    )
    return representatives.dropDuplicates([root_col]).drop(result_col, root_col)


def _cluster_fingerprints(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint, and each fingerprint's cluster with its minimum document key and size."""
    fingerprints = materialize(
        texts.select(
            *DOC_KEY, fingerprint("text", shingle_words).alias("fingerprint")
        ).distinct()
    )
    agg_exprs = F.min(F.struct(*DOC_KEY)).alias("own"), F.count("*").alias("n")
    nodes = materialize(fingerprints.groupBy("fingerprint").agg(*agg_exprs))
    roots = connected_components(
        find_near_duplicate_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    clustered = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    stats = materialize(
        clustered.groupBy("root").agg(
            F.min("own").alias("first"), F.sum("n").alias("component_size")
        )
    )
    return fingerprints, clustered.select("fingerprint", "root").join(stats, "root")


def _segment_masks(n_segments: int) -> list[Column]:
    bounds = [BITS * i // n_segments for i in range(n_segments + 1)]
    masks = np.array(
        [(1 << end) - (1 << start) for start, end in zip(bounds, bounds[1:])], np.uint64
    )
    return [F.lit(mask).cast("bigint") for mask in masks.view(np.int64).tolist()]


def _match_segment_values(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Pair segment values that differ in at most one bit, pruning pairs whose buckets cannot contain a match.

    A variant is a wildcard position plus the value with that bit cleared. Values with a 0 at that position are joined
    to those with a 1. Bits set in every fingerprint of one bucket and none of the other's give a lower bound on the
    Hamming distance.
    """
    variants = buckets.withColumn(
        "wildcard", F.explode(F.lit(list(range(BITS))))
    ).where("bit_get(mask, wildcard) = 1")
    variants = variants.withColumn("rest", F.expr("value & ~shiftleft(1L, wildcard)"))
    zeros = variants.where("value = rest").select(
        "wildcard", "rest", "mask", "tiles", "in_all", "in_any"
    )
    ones = variants.where("value <> rest").selectExpr(
        "wildcard",
        "rest",
        "tiles AS other_tiles",
        "in_all AS other_all",
        "in_any AS other_any",
    )
    one_bit_pairs = (
        zeros.join(ones, ["rest", "wildcard"])
        .where(
            f"bit_count((in_all & ~other_any) | (other_all & ~in_any)) <= {max_distance}"
        )
        .selectExpr(
            "mask",
            "rest AS value",
            "tiles",
            "rest | shiftleft(1L, wildcard) AS other_value",
            "other_tiles",
        )
    )
    return one_bit_pairs.union(
        buckets.where("in_all <> in_any").select(
            "mask", "value", "tiles", "value", "tiles"
        )
    )


def _verify_candidate_pairs(tile_pairs: DataFrame, max_distance: int) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges, n_pending = [np.zeros((2, 0), np.int64)], 0
            for members, other_members in zip(*batch.columns):
                left = members.values.to_numpy()
                right = other_members.values.to_numpy()
                left_idx, right_idx = np.nonzero(
                    np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                    <= max_distance
                )
                edges.append(np.stack([left[left_idx], right[right_idx]]))
                if (n_pending := n_pending + len(left_idx)) >= _MAX_PENDING_EDGES:
                    edges = [np.stack(spanning_stars(*np.hstack(edges)))]
                    n_pending = 0
            yield pa.record_batch(
                list(spanning_stars(*np.hstack(edges))), ["one", "other"]
            )

    return tile_pairs.mapInArrow(verify_batches, "one BIGINT, other BIGINT")
