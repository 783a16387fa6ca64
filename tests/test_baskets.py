from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

from caremart.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from tests.support import create_df, collect_sorted_rows


def create_baskets_df(spark, baskets: list[list[int]]):
    rows = (
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    )
    return create_df(spark, "basket int, item int", *rows)


def count_itemsets(baskets: list[list[int]], sizes: range) -> Counter:
    return Counter(
        itemset
        for items in baskets
        for size in sizes
        for itemset in combinations(sorted(set(items)), size)
    )


def test_frequent_pair_counts_include_largest_baskets(spark):
    rng = Random(1)
    baskets = [rng.choices(range(30), k=rng.randint(1, 6)) for _ in range(60)]
    baskets += [list(range(200))] * 2
    counts = count_itemsets(baskets, range(1, 3))
    assert collect_sorted_rows(
        find_frequent_pairs(create_baskets_df(spark, baskets), min_count=3)
    ) == sorted(
        (*pair, count, counts[pair[:1]], counts[pair[1:]], len(baskets))
        for pair, count in counts.items()
        if len(pair) == 2 and count >= 3
    )


def test_finds_itemsets_of_all_sizes_meeting_min_count_and_support(spark):
    rng = Random(2)
    baskets = [rng.choices(range(7), k=rng.randint(1, 8)) for _ in range(70)]
    actual = collect_sorted_rows(
        find_frequent_itemsets(
            create_baskets_df(spark, baskets), min_count=3, one_in=10
        )
    )
    assert actual == sorted(
        (list(itemset), count, count / 70)
        for itemset, count in count_itemsets(baskets, range(1, 8)).items()
        if count >= 7
    )
    assert max(len(items) for items, _, _ in actual) > 2
