"""Exact item co-occurrence counts across baskets, at a cost that scales with the number of sale lines.

Items are small integer IDs that encode barcodes or names. Lines are shuffled once into a materialised
table of *baskets*: sale_id, size, the sorted items and, optionally, their units.

An ordinary basket produces at most `WIDE_BASKET / 2` pairs per line, and these are aggregated
map-side before the shuffle. Wide baskets would produce far more pairs than lines, so they are
counted separately. No basket is dropped or truncated.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.frames import union_all
from tillwork.operators.sequencing import SortOrder, assign_ids
from tillwork.operators.skew import lookup_join, repartition_by_key, estimate_task_count
from tillwork.runtime import materialise, get_shuffle_partitions

# Baskets with more items than this are treated as wide.
WIDE_BASKET = 100

# Items that appear in fewer wide baskets than this are counted with a join instead of pair enumeration.
_FEW_WIDE_BASKETS_THRESHOLD = 8

_PAIR_KEY = ["item_a", "item_b"]


class Baskets(NamedTuple):
    """Ordinary baskets, wide baskets (None if there are none), and total counts across both."""

    ordinary: DataFrame
    wide: DataFrame | None
    basket_count: int
    pair_count: int


def assign_item_ids(labels: DataFrame, order: SortOrder) -> DataFrame:
    """Add an item column of sequential IDs, starting at 1 and sorted by `order`."""
    return assign_ids(labels, "item", order).rows.withColumn(
        "item", F.expr("INT(item)")
    )


def repartition_by_sale(lines: DataFrame, sale_detail: DataFrame) -> DataFrame:
    """Repartition `lines` by sale_id, estimating the partition count from their source, `sale_detail`."""
    num_tasks = estimate_task_count(sale_detail)
    return (
        repartition_by_key(lines, ["sale_id"], num_tasks)
        if num_tasks > 1
        else lines.repartition("sale_id")
    )


def build_baskets(lines: DataFrame) -> Baskets:
    """Group lines into baskets. Lines must be unique on (sale_id, item) and may have a units column."""
    baskets = materialise(_aggregate_baskets(lines))
    basket_count, pair_count, max_size = baskets.selectExpr(
        "count(*)", "sum(size * (size - 1L) div 2)", "max(size)"
    ).first()
    wide = (
        baskets.where(f"size > {WIDE_BASKET}")
        if basket_count and max_size > WIDE_BASKET
        else None
    )
    return Baskets(
        baskets.where(f"size <= {WIDE_BASKET}"), wide, basket_count, pair_count or 0
    )


def build_barcode_baskets(sale_detail: DataFrame) -> tuple[DataFrame, Baskets]:
    """Return each sold barcode's item ID and basket_count, and the baskets. IDs ascend with frequency."""
    barcode_counts = sale_detail.groupBy("barcode_number").agg(
        F.expr("count(*) AS basket_count")
    )
    items = assign_item_ids(barcode_counts, ["basket_count", "barcode_number"])
    lines = lookup_join(
        sale_detail.select("sale_id", "barcode_number"),
        items,
        "barcode_number",
        "inner",
    )
    return items, build_baskets(
        repartition_by_key(
            lines.select("sale_id", "item"),
            ["sale_id"],
            estimate_task_count(sale_detail),
        )
    )


def drop_rare_items(items: DataFrame, baskets: Baskets, min_count: int) -> Baskets:
    """Prune items in fewer than `min_count` baskets from `build_barcode_baskets` output; no frequent itemset has them."""
    rare_item_count = items.where(f"basket_count < {min_count:d}").count()
    frequent_items = F.expr(f"filter(items, item -> item > {rare_item_count})")
    wide = (
        None
        if baskets.wide is None
        else baskets.wide.withColumn("items", frequent_items)
    )
    return baskets._replace(
        ordinary=baskets.ordinary.withColumn("items", frequent_items), wide=wide
    )


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode baskets back into one row per sale line."""
    if "units" in baskets.columns:
        return baskets.selectExpr(
            "sale_id", "inline(arrays_zip(items, units)) AS (item, units)"
        )
    return baskets.selectExpr("sale_id", "explode(items) AS item")


def count_pairs(
    ordinary: DataFrame, wide: DataFrame | None = None, min_count: int = 1
) -> DataFrame:
    """Return pairs (item_a < item_b) with pair_count, the exact number of baskets containing both items.

    If the baskets have units, units_a and units_b are summed over those baskets. The result includes every
    pair that occurs in an ordinary basket or in at least `min_count` baskets, and may include others.

    A pair absent from all ordinary baskets can only reach `min_count` if both items recur in wide
    baskets. Wide baskets therefore enumerate pairs only for recurring items, in chunks distributed across
    the cluster. For other items, pairs from ordinary baskets are joined to the few wide baskets containing them.
    """
    ordinary_pairs = _aggregate_pairs(_explode_pairs(ordinary))
    if wide is None:
        return ordinary_pairs
    ordinary_pairs = materialise(ordinary_pairs)
    wide_lines = materialise(explode_baskets(wide))
    recurring_items = (
        wide_lines.groupBy("item")
        .count()
        .where(f"count >= {min(min_count, _FEW_WIDE_BASKETS_THRESHOLD):d}")
    )
    recurring_lines = wide_lines.join(recurring_items, "item", "left_semi")
    infrequent_lines = wide_lines.join(recurring_items, "item", "left_anti")
    wide_occurrences = [
        _explode_pairs(split_wide_baskets(recurring_lines)),
        _find_pair_occurrences(ordinary_pairs, infrequent_lines, "a", wide_lines, "b"),
        _find_pair_occurrences(
            ordinary_pairs, infrequent_lines, "b", recurring_lines, "a"
        ),
    ]
    return _aggregate_pairs(union_all([ordinary_pairs, *wide_occurrences]))


def find_frequent_pairs(
    items: DataFrame, baskets: Baskets, min_count: int
) -> DataFrame:
    """Return one row per pair that occurs in at least `min_count` baskets, given `build_barcode_baskets` output.

    Each row has pair_count and the columns of `items` for both items, suffixed with _a and _b.
    """
    pruned_baskets = drop_rare_items(items, baskets, min_count)
    pairs = count_pairs(pruned_baskets.ordinary, pruned_baskets.wide, min_count).where(
        f"pair_count >= {min_count:d}"
    )
    for suffix in "ab":
        pairs = pairs.join(
            items.toDF(*(f"{column}_{suffix}" for column in items.columns)),
            f"item_{suffix}",
        )
    return pairs


def split_wide_baskets(wide_lines: DataFrame) -> DataFrame:
    """Split wide baskets into chunks, one array suffix per `WIDE_BASKET` items, and repartition them.

    The `own` column is the number of leading items that the chunk is responsible for combining with later items.
    """
    baskets = _aggregate_baskets(wide_lines)
    start_expr = f"explode(sequence(1, size, {WIDE_BASKET})) AS start"
    slice_exprs = (
        f"slice({column}, start, size) AS {column}"
        for column in ("items", "units")
        if column in baskets.columns
    )
    chunks = baskets.selectExpr("*", start_expr).selectExpr(
        *slice_exprs, f"{WIDE_BASKET} AS own"
    )
    return chunks.repartition(get_shuffle_partitions(baskets.sparkSession))


def _aggregate_baskets(lines: DataFrame) -> DataFrame:
    if "units" not in lines.columns:
        baskets = lines.groupBy("sale_id").agg(
            F.expr("sort_array(collect_list(item)) AS items")
        )
        return baskets.selectExpr("*", "size(items) AS size")
    baskets = lines.groupBy("sale_id").agg(
        F.expr("sort_array(collect_list(struct(item, units))) AS lines")
    )
    return baskets.selectExpr(
        "sale_id", "lines.item AS items", "lines.units AS units", "size(lines) AS size"
    )


def _explode_pairs(baskets: DataFrame) -> DataFrame:
    """Pair each of a row's first `WIDE_BASKET` items with every later item.

    This yields all pairs of an ordinary basket, or one chunk's share of the pairs of a wide basket.
    """
    unit_exprs = (
        ["units[a] AS units_a", "units[a + b + 1] AS units_b"]
        if "units" in baskets.columns
        else []
    )
    return (
        baskets.selectExpr(
            "*", f"posexplode(slice(items, 1, {WIDE_BASKET})) AS (a, item_a)"
        )
        .selectExpr("*", "posexplode(slice(items, a + 2, size(items))) AS (b, item_b)")
        .selectExpr(*_PAIR_KEY, "1L AS pair_count", *unit_exprs)
    )


def _find_pair_occurrences(
    pairs: DataFrame,
    first_lines: DataFrame,
    first_suffix: str,
    second_lines: DataFrame,
    second_suffix: str,
) -> DataFrame:
    """Find occurrences of `pairs` with the `first_suffix` item in `first_lines` and the other in `second_lines`."""

    def add_suffix(lines: DataFrame, suffix: str) -> DataFrame:
        return lines.withColumnsRenamed(
            {"item": f"item_{suffix}", "units": f"units_{suffix}"}
        )

    return (
        pairs.selectExpr(*_PAIR_KEY, "1L AS pair_count")
        .join(add_suffix(first_lines, first_suffix), f"item_{first_suffix}")
        .join(
            add_suffix(second_lines, second_suffix),
            ["sale_id", f"item_{second_suffix}"],
        )
        .drop("sale_id")
    )


def _aggregate_pairs(occurrences: DataFrame) -> DataFrame:
    sum_exprs = (
        F.expr(f"sum({name}) AS {name}")
        for name in occurrences.columns
        if name not in _PAIR_KEY
    )
    return occurrences.groupBy(_PAIR_KEY).agg(*sum_exprs)
