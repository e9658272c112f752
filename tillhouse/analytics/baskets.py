"""Market basket analysis: products bought together in the same POS transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.parsing import parse_columns
from tillhouse.lake.scratch import materialize
from tillhouse.operators.itemsets import frequent_itemsets, frequent_pairs


def find_product_pairs(transactions: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift."""
    basket_items, basket_count = _build_baskets(transactions)
    return frequent_pairs(basket_items, min_baskets).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        "pair_baskets / baskets_a AS confidence_a_to_b",
        f"pair_baskets / baskets_a * {basket_count} / baskets_b AS lift",
    )


def find_frequent_product_sets(
    transactions: DataFrame, min_baskets: int = 5, support_denominator: int = 1000
) -> DataFrame:
    """Return frequent product itemsets of any size.

    An itemset must occur in at least ``min_baskets`` baskets and have support of at least ``1 / support_denominator``.
    """
    basket_items, basket_count = _build_baskets(transactions)
    min_support_count = max(min_baskets, -(-basket_count // support_denominator))
    return frequent_itemsets(basket_items, min_support_count).selectExpr(
        "array_join(CAST(itemset AS ARRAY<STRING>), ',') AS product_ids",
        "size(itemset) AS set_size",
        "baskets",
        f"baskets / {basket_count} AS support",
    )


def _build_baskets(transactions: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (basket, item) pairs of purchased products and the number of baskets."""
    purchases = parse_columns(transactions).filter(
        "transaction_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0"
    )
    basket_items = materialize(
        purchases.selectExpr(
            "transaction_id AS basket", "product_id AS item"
        ).distinct()
    )
    return basket_items, basket_items.select("basket").distinct().count()
