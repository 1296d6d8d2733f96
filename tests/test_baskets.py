"""Test frequent itemset mining against a brute-force count of every product combination."""

import random
from collections import Counter
from itertools import combinations

from tests.builders import make_df
from tests.support import collect_dict
from tillhouse.analytics.baskets import find_frequent_itemsets


def test_itemsets_are_exact_when_some_baskets_contain_every_product(shuffling):
    rng, products = random.Random(1), range(20)
    baskets = [
        products,
        products,
        *(sorted(rng.sample(products, rng.randint(1, 7))) for _ in range(40)),
    ]
    rows = [
        (customer_key, 1, product)
        for customer_key, basket in enumerate(baskets)
        for product in basket
    ]
    facts_df = make_df(
        shuffling, "customer_key bigint, date_key bigint, product_key bigint", rows
    )
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    expected = {
        ",".join(map(str, itemset)): count
        for itemset, count in support_counts.items()
        if count >= 3
    }
    assert (
        collect_dict(find_frequent_itemsets(facts_df), "product_keys", "baskets")
        == expected
    )
