"""Exact top-k co-occurrence that avoids the quadratic cost caused by a few crawlers.

A member with the whole catalogue pairs every item with every other. Such *heavy* members are
encoded in a per-item bitmask instead of being counted pairwise. Pairs that share a regular member
are counted in tiles, adding the number of common bits. All other pairs are scored by mask alone,
so the first few items per mask can represent the rest. No member or item is capped or dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    lit,
    when,
)

from logwake.functions.measures import sum_or_zero
from logwake.operators import tiles
from logwake.operators.joins import materialize_lookup
from logwake.operators.ranking import top_per_group
from logwake.storage import materialize

# Heavy member counts to evaluate. The last is the capacity of the bitmask.
_HEAVY_MEMBER_COUNT_CANDIDATES = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 63)

# A member whose items fit in this many blocks is cheap enough to count in tiles.
_HEAVY_BLOCKS = 2


def top_cooccurrences(
    memberships: DataFrame,
    k: int,
    min_shared: int = 1,
    block_items: int = tiles.BLOCK_ITEMS,
) -> DataFrame:
    """Find each item's top ``k`` co-occurring items, given rows of ``member`` and ``item``.

    Returns ``item``, ``position``, ``other``, ``shared`` (common members) and ``overlap`` (Jaccard
    similarity). Pairs are ranked by ``shared``, with ties broken by the smaller ``other``.
    """
    memberships = materialize(memberships.select("member", "item").distinct())
    heavy_members = _select_heavy_members(memberships, k, _HEAVY_BLOCKS * block_items)
    items = materialize(
        _compute_item_stats(memberships, heavy_members).where(
            col("members") >= min_shared
        )
    )
    is_heavy = col("member").isin(heavy_members)
    pairs = tiles.find_top_pairs(
        memberships.where(~is_heavy), items, k, min_shared, block_items
    )
    if heavy_members:
        representatives = materialize(
            top_per_group(items.where("mask != 0"), ["mask"], ["item"], k + 1)
        )
        unmasked = representatives.withColumn("mask", lit(0))
        representative_pairs = tiles.find_top_pairs(
            memberships.where(is_heavy), unmasked, k, min_shared, block_items
        )
        pairs = (
            _top_pairs_per_item(pairs, k)
            .drop("position")
            .union(
                _get_candidates_by_mask(
                    items, representatives, _top_pairs_per_item(representative_pairs, k)
                )
            )
        )
        pairs = pairs.groupBy("item", "other").agg(F.max("shared").alias("shared"))

    member_counts = materialize_lookup(items.select("item", "members"))
    union_size = col("members") + col("other_members") - col("shared")
    return (
        _top_pairs_per_item(pairs.where(col("shared") >= min_shared), k)
        .join(member_counts, "item")
        .join(member_counts.toDF("other", "other_members"), "other")
        .select(
            "item",
            "position",
            "other",
            "shared",
            (col("shared") / union_size).alias("overlap"),
        )
    )


def _select_heavy_members(memberships: DataFrame, k: int, item_threshold: int) -> list:
    """Return the largest members, choosing how many to minimize the estimated pair count.

    Each additional heavy member splits the mask groups, which adds representative items.
    """
    item_counts = (
        memberships.groupBy("member").count().where(col("count") > item_threshold)
    )
    largest = item_counts.orderBy(desc("count"), "member").take(
        _HEAVY_MEMBER_COUNT_CANDIDATES[-1]
    )
    if not largest:
        return []
    members, counts = map(list, zip(*largest))
    mask_widths = sorted(
        {min(width, len(members)) for width in _HEAVY_MEMBER_COUNT_CANDIDATES}
    )
    mask_counts = (
        approx_count_distinct(col("mask").bitwiseAND(2**n - 1)) for n in mask_widths
    )
    costs = {
        n: sum(min(c, num_masks * (k + 1)) ** 2 for c in counts[:n])
        + sum(c**2 for c in counts[n:])
        for n, num_masks in zip(
            mask_widths,
            _compute_item_stats(memberships, members).agg(*mask_counts).first(),
        )
    }
    return members[: min(costs, key=costs.get)]


def _compute_item_stats(memberships: DataFrame, heavy_members: list) -> DataFrame:
    """Return each item's member count (``members``) and heavy member bitmask (``mask``)."""
    mask = sum_or_zero(_heavy_member_bit(heavy_members)).alias("mask")
    return memberships.groupBy("item").agg(count("*").alias("members"), mask)


def _heavy_member_bit(heavy_members: list) -> Column:
    bits = (
        when(col("member") == member, 1 << index)
        for index, member in enumerate(heavy_members)
    )
    return coalesce(*bits, lit(0))


def _get_candidates_by_mask(
    items: DataFrame, representatives: DataFrame, representative_pairs: DataFrame
) -> DataFrame:
    """Pair each item with its mask's first representative and that representative's top matches."""
    first_per_mask = representatives.where("position = 1").select("item", "mask")
    matches = first_per_mask.join(representative_pairs, "item").select(
        "mask", "other", "shared"
    )
    matches = matches.union(first_per_mask.select("mask", "item", bit_count("mask")))
    candidates = items.join(materialize_lookup(matches), "mask")
    return candidates.where("item != other").select("item", "other", "shared")


def _top_pairs_per_item(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(pairs, ["item"], [desc("shared"), "other"], k)
