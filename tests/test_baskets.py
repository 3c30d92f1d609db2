"""Test frequent itemset mining against brute-force counts of every basket subset."""

import random
from collections import Counter
from itertools import combinations

from tallyhouse.reports import baskets
from tests.support import to_multiset, make_df


def collect_frequent_itemsets(spark, orders):
    items = [
        (order_id, product)
        for order_id, order in enumerate(orders)
        for product in order
    ]
    itemsets_df = baskets.find_frequent_itemsets(
        make_df(spark, "order_id bigint, product_id bigint", items)
    )
    return to_multiset(itemsets_df.select("product_ids", "baskets"))


def test_finds_all_itemsets_without_broadcast(spark, as_if_large):
    rng = random.Random(0)
    orders = [rng.choices(range(-2, 11), k=rng.randint(1, 8)) for _ in range(30)]
    counts = Counter(
        subset
        for order in orders
        for size in range(2, 9)
        for subset in combinations(sorted(set(order)), size)
    )
    assert collect_frequent_itemsets(spark, orders) == to_multiset(
        [
            (",".join(map(str, subset)), count)
            for subset, count in counts.items()
            if count >= 3
        ]
    )


def test_large_basket_counts_toward_support(spark):
    all_products = list(range(1000))
    single_item_orders = [[product] for product in all_products] * 3
    orders = [all_products, *single_item_orders, *[[7, 500, 999]] * 3, [1, 2], [1, 2]]
    assert collect_frequent_itemsets(spark, orders) == to_multiset(
        [("7,500", 4), ("7,999", 4), ("500,999", 4), ("7,500,999", 4)]
    )
