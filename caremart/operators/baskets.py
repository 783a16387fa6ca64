"""Market basket analysis over (`basket`, `item`) rows. Duplicate rows are ignored.

Items must come from a fixed vocabulary, whose cardinality bounds the basket size.
"""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.operators.lookup import Lookup
from caremart.scratch import materialize_with_metrics
from caremart.sizing import get_shuffle_partitions


def find_frequent_pairs(df: DataFrame, min_count: int) -> DataFrame:
    """Return item pairs (`item_a` < `item_b`) that co-occur in at least `min_count` baskets.

    Also returns `pair_count`, each item's own count (`count_a`, `count_b`) and `basket_count`.

    Pairs are generated from frequent items only, once per distinct set of frequent items, and are
    aggregated map-side. The `min_count - 1` largest baskets are excluded from pair generation,
    since a frequent pair must also occur in another basket. Their contribution to each pair's
    count is added afterwards.
    """
    baskets, metrics = materialize_with_metrics(_collect_basket_items(df))
    largest_baskets = (
        baskets.orderBy(F.size("items").desc(), "basket")
        .select("basket")
        .take(min_count - 1)
    )
    is_largest = F.col("basket").isin([row.basket for row in largest_baskets])
    exploded = baskets.select(
        "basket", *alias_columns(is_widest=is_largest, item="explode(items)")
    )
    frequent_items = Lookup.materialized(
        exploded.groupBy("item")
        .agg(
            *alias_columns(
                count="count(*)", widest="collect_set(if(is_widest, basket, NULL))"
            )
        )
        .filter(f"count >= {min_count}")
    )
    pairs = (
        _collect_basket_items(
            frequent_items.matching(
                exploded.filter("NOT is_widest"), "item", spread_by=["basket"]
            )
        )
        .groupBy("items")
        .count()
        .selectExpr("*", "posexplode(items) AS (place, item_a)")
        .selectExpr(
            "item_a", "explode(slice(items, place + 2, size(items))) AS item_b", "count"
        )
        .groupBy("item_a", "item_b")
        .agg(*alias_columns(in_others="sum(count)"))
    )
    return (
        pairs.join(frequent_items.table.toDF("item_a", "count_a", "widest_a"), "item_a")
        .join(frequent_items.table.toDF("item_b", "count_b", "widest_b"), "item_b")
        .selectExpr(
            "item_a",
            "item_b",
            "in_others + size(array_intersect(widest_a, widest_b)) AS pair_count",
            "count_a",
            "count_b",
            f"{metrics['row_count']}L AS basket_count",
        )
        .filter(f"pair_count >= {min_count}")
    )


def find_frequent_itemsets(df: DataFrame, min_count: int, one_in: int) -> DataFrame:
    """Return itemsets that occur in at least `min_count` baskets and have support >= 1 / `one_in`.

    Each row holds the sorted `items`, their `count` and their `support` (fraction of all baskets).
    """
    baskets, metrics = materialize_with_metrics(
        _collect_basket_items(df).select("items")
    )
    basket_count = metrics["row_count"]
    count_threshold = max(min_count, ceil(basket_count / one_in))
    if count_threshold > basket_count:
        return baskets.selectExpr("items", "0L AS count", "0D AS support").filter(
            "false"
        )
    # FPGrowth rounds minSupport * basket_count up, so subtract 0.5 to get `count_threshold`.
    fp_growth = FPGrowth(
        minSupport=(count_threshold - 0.5) / basket_count,
        numPartitions=get_shuffle_partitions(df.sparkSession),
    )
    return fp_growth.fit(baskets).freqItemsets.selectExpr(
        "sort_array(items) AS items",
        "freq AS count",
        f"freq / {basket_count} AS support",
    )


def _collect_basket_items(df: DataFrame) -> DataFrame:
    return df.groupBy("basket").agg(
        *alias_columns(items="sort_array(collect_set(item))")
    )
