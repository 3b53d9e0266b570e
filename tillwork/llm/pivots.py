"""Pivot-based Hamming similarity search over 64-bit fingerprints.

By the triangle inequality, if two fingerprints are within r bits, their distances to any pivot differ
by at most r. Candidate pairs that exceed this bound for some pivot are pruned, and the exact Hamming
distance is computed only for the rest.

The pivot distances also drive candidate generation. Pivots come in pairs that differ in two bits unique
to that pair, and a fingerprint's *coordinate* is the difference between its distances to the two. Flipping
a bit changes only one coordinate, so near fingerprints agree in all but at most r coordinates. Rows are
bucketed into cells by blocks of coordinates, so that every near pair shares at least one cell.

A large cluster of near-duplicates creates a few dense cells in which most comparisons are redundant. These
cells are first linked in short sorted runs, and pairs within their largest component are then skipped
(Sutton, Ben-Nun and Barak, "Optimizing parallel graph connectivity computation via subgraph sampling", 2018).
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillwork.llm.buckets import plan_pigeonhole_blocks, salt_buckets
from tillwork.llm.components import find_connected_components, union_components
from tillwork.llm.workers import prepare_workers
from tillwork.operators.sequencing import add_row_number
from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise, get_shuffle_partitions

_NUM_PIVOT_PAIRS = 32
_BASE_PIVOTS = [xxh64_intdigest(bytes([i])) for i in range(_NUM_PIVOT_PAIRS)]
PIVOTS = np.array(
    [
        *_BASE_PIVOTS,
        *(base_pivot ^ 3 << 2 * i for i, base_pivot in enumerate(_BASE_PIVOTS)),
    ],
    np.uint64,
).view(np.int64)

# A coordinate is -2, 0 or 2, and two random fingerprints agree on it with probability 3/8.
_BITS_PER_COORDINATE = -math.log2(3 / 8)
_CELL_ROWS = 128
_BATCH_ROWS = 20_000
# Up to this many parts, comparing all pairs of parts is cheaper than finding a cell's largest component.
_FEW_PARTS_THRESHOLD = 4


def compute_pivot_distances(fingerprints: DataFrame) -> DataFrame:
    """Return (fingerprint, distances), with the Hamming distance to each of the `PIVOTS`."""
    distances_sql = ", ".join(
        f"tinyint(bit_count(fingerprint ^ ({pivot}L)))" for pivot in PIVOTS
    )
    return fingerprints.selectExpr(
        "fingerprint", f"array({distances_sql}) AS distances"
    )


def find_near_edges(
    fingerprints: DataFrame, max_distance: int, part_rows: int = 512
) -> DataFrame:
    """Return edges (a, b) with the same connected components as the graph of all pairs within `max_distance` bits.

    `fingerprints` must be distinct. Cells with more than `part_rows` rows, typically caused by large
    clusters of near-duplicates, are split into parts. Each pair of parts forms a tile, unless both are
    already known to be in the same component. A tile emits at most one edge per row, regardless of how
    many of its pairs match.
    """
    prepare_workers(fingerprints.sparkSession)
    cells = salt_buckets(
        _assign_cells(fingerprints, max_distance), "cell", "fingerprint", part_rows
    )
    is_dense = F.col("parts") > _FEW_PARTS_THRESHOLD
    sparse_edges = _links(
        _assign_tiles(cells.where(~is_dense).withColumn("loose_parts", F.col("parts"))),
        max_distance,
    )
    dense_cells = materialise(cells.where(is_dense).drop("parts", "part"))
    if dense_cells.isEmpty():
        return sparse_edges
    roots = find_connected_components(
        sparse_edges.union(
            _links(_tile_sorted_runs(dense_cells, part_rows), max_distance)
        )
    )
    return roots.toDF("a", "b").union(
        _links(
            _assign_tiles(_split_cells_by_core(dense_cells, roots, part_rows)),
            max_distance,
        )
    )


def _assign_cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one (fingerprint, distances, cell) row per fingerprint and combination of blocks."""
    pivot_distances = materialise(compute_pivot_distances(fingerprints))
    blocks, block_combos = plan_pigeonhole_blocks(
        _NUM_PIVOT_PAIRS,
        _BITS_PER_COORDINATE,
        max_distance,
        pivot_distances.count(),
        _CELL_ROWS,
    )
    block_exprs = [
        ", ".join(f"distances[{i}] - distances[{i + _NUM_PIVOT_PAIRS}]" for i in block)
        for block in blocks
    ]
    cell_keys = [
        F.xxhash64(F.lit(i), *(f"block_{block}" for block in combo))
        for i, combo in enumerate(block_combos)
    ]
    # The second pivot of a pair adds almost no pruning power, so shuffle only the base pivot distances.
    return pivot_distances.selectExpr(
        "*",
        *(
            f"xxhash64({block_expr}) AS block_{i}"
            for i, block_expr in enumerate(block_exprs)
        ),
    ).select(
        "fingerprint",
        F.slice("distances", 1, _NUM_PIVOT_PAIRS).alias("distances"),
        F.explode(F.array(*cell_keys)).alias("cell"),
    )


def _tile_sorted_runs(cells: DataFrame, run_rows: int) -> DataFrame:
    """Group consecutive sorted rows into tiles. The sort key is rotated per cell so that runs overlap across cells."""
    rotation_sql = "int(pmod(cell, 64))"
    rotated = F.expr(
        f"shiftleft(fingerprint, {rotation_sql}) | shiftrightunsigned(fingerprint, 64 - {rotation_sql})"
    )
    numbered = add_row_number(cells, "place", ["cell"], [rotated])
    tile_sql = f"xxhash64(cell, place DIV {run_rows:d}) AS tile"
    return numbered.selectExpr("fingerprint", "distances", "true AS loose", tile_sql)


def _split_cells_by_core(
    cells: DataFrame, roots: DataFrame, part_rows: int
) -> DataFrame:
    """Split each cell into `loose_parts` non-core parts, followed by parts of its core (the largest known component).

    Cells that contain only core rows are already connected and are dropped.
    """
    joined = lookup_join(
        cells, roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    with_roots = materialise(
        joined.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_sizes = with_roots.groupBy("cell", "root").count()
    cores = component_sizes.groupBy("cell").agg(
        F.expr("max(struct(count, root)).root AS core"),
        F.expr(f"int(ceil(max(count) / {part_rows:d})) AS core_parts"),
        F.expr(f"int(ceil((sum(count) - max(count)) / {part_rows:d})) AS loose_parts"),
    )
    return lookup_join(
        with_roots, materialise(cores.where("loose_parts > 0")), "cell", "inner"
    ).selectExpr(
        "*",
        "loose_parts + core_parts AS parts",
        """IF(root = core, loose_parts + pmod(hash(fingerprint), core_parts), pmod(hash(fingerprint), loose_parts))
           AS part""",
    )


def _assign_tiles(cells: DataFrame) -> DataFrame:
    """Return (fingerprint, distances, loose, tile), pairing each of a cell's first `loose_parts` with every other part."""
    tile_sql = "xxhash64(cell, least(part, other), greatest(part, other)) AS tile"
    return (
        cells.withColumn("loose", F.expr("part < loose_parts"))
        .selectExpr(
            "*", "explode(sequence(0, IF(loose, parts, loose_parts) - 1)) AS other"
        )
        .where("parts = 1 OR other <> part")
        .selectExpr("fingerprint", "distances", "loose", tile_sql)
    )


def _links(tiles: DataFrame, max_distance: int) -> DataFrame:
    num_batches = max(
        4 * get_shuffle_partitions(tiles.sparkSession), tiles.count() // _BATCH_ROWS
    )
    by_batch = tiles.withColumn("batch", F.pmod("tile", F.lit(num_batches))).groupBy(
        "batch"
    )
    return by_batch.applyInArrow(
        lambda batch: _find_tile_edges(batch, max_distance), "a bigint, b bigint"
    )


def _find_tile_edges(batch: pa.Table, max_distance: int) -> pa.Table:
    """Find edges by comparing each `loose` row with every later row in its tile, one offset at a time."""
    batch = batch.sort_by([("tile", "ascending"), ("loose", "descending")])
    tiles = batch["tile"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    distances = (
        batch["distances"].combine_chunks().flatten().to_numpy().reshape(len(batch), -1)
    )
    left = np.flatnonzero(batch["loose"].to_numpy())
    roots = np.arange(len(batch))
    max_offsets = (
        np.searchsorted(tiles, tiles, side="right") - np.arange(len(batch)) - 1
    )
    for offset in count(1):
        left = left[max_offsets[left] >= offset]
        if not len(left):
            break
        candidates = left[
            _all_within(
                distances.take(left, 0) - distances.take(left + offset, 0), max_distance
            )
        ]
        differing_bits = (
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        ).view(np.uint64)
        matches = candidates[np.bitwise_count(differing_bits) <= max_distance]
        union_components(roots, matches, matches + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(batch)))
    return pa.table({"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]})


def _all_within(differences: np.ndarray, limit: int) -> np.ndarray:
    """Check that all 32 differences in each row are within `limit`. Bit packing is faster than a row-wise max."""
    return np.packbits(np.abs(differences) > limit).view(np.uint32) == 0
