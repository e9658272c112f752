"""Revenue analytics by product and brand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null_sql
from tillhouse.functions.parsing import filter_parsed
from tillhouse.functions.times import trunc_to_month
from tillhouse.operators.as_of import join_as_of_day
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.rows import union_all
from tillhouse.operators.running_totals import with_prefix_sums
from tillhouse.plans.fact import MEASURES, rollup_aggregates, line_aggregates
from tillhouse.plans.sales import REVENUE

# Floating-point sums depend on the order of addition, so round them to keep tie-breaking deterministic.
RANKED_REVENUE = f"round(sum({REVENUE}), 4)"


def build_star_rollup(
    sale_lines: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up the fact measures by month, store region and brand. ``grain`` identifies each row's aggregation level.

    Subtotals are computed from the finest-grain aggregates to avoid expanding every sale line once per grouping set.
    """
    dimensions = ("sales_month", "store_region", "product_brand")
    sales = sale_lines.select(
        _sales_month(), "store_id", "product_id", "quantity", "unit_price"
    )
    sales = lookup_join(sales, stores.select("store_id", "store_region"), ["store_id"])
    sales = lookup_join(
        sales, products.select("product_id", "product_brand"), ["product_id"]
    )
    base_aggregates = sales.groupBy(*dimensions).agg(*line_aggregates())
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'brand' WHEN 1 THEN 'region' ELSE 'month' END AS grain"
    )
    subtotals = base_aggregates.groupingSets(
        [dimensions, dimensions[:2], dimensions[:1]], *dimensions
    ).agg(grain, *rollup_aggregates())
    # Unlike a grouping set, a global aggregate returns a row even when the input is empty.
    grand_total = base_aggregates.agg(
        F.lit("total").alias("grain"), *rollup_aggregates()
    ).fillna({"transaction_count": 0})
    return union_all([subtotals, grand_total]).select("grain", *dimensions, *MEASURES)


def rank_top_products(
    sale_lines: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by revenue per store and month, breaking ties by lowest product ID.

    Spark pushes the rank limit into each task before the shuffle, so even a large store shuffles only its top rows.
    """
    monthly_totals = (
        filter_parsed(
            sale_lines, all_not_null_sql("transaction_date", "store_id", "product_id")
        )
        .groupBy("store_id", _sales_month(), "product_id")
        .agg(F.sum("quantity").alias("units"), F.expr(RANKED_REVENUE).alias("revenue"))
        .filter("revenue IS NOT NULL")
    )
    rank_window = Window.partitionBy("store_id", "sales_month").orderBy(
        F.desc("revenue"), "product_id"
    )
    top_products = monthly_totals.withColumn(
        "product_rank", F.row_number().over(rank_window)
    ).filter(f"product_rank <= {top_n}")
    enriched = lookup_join(
        top_products, products.select("product_id", "product_name"), ["product_id"]
    )
    return enriched.select(
        "store_id",
        "sales_month",
        "product_rank",
        "product_id",
        "product_name",
        "units",
        "revenue",
    )


def assign_abc_classes(
    purchases: DataFrame, a_threshold: float = 0.8, b_threshold: float = 0.95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes from the cumulative revenue share of higher-ranked products."""
    product_revenue = (
        purchases.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(F.expr(RANKED_REVENUE).alias("revenue"))
        .filter("revenue > 0")
    )
    ranked, totals = with_prefix_sums(
        product_revenue,
        [F.desc("revenue"), "product_id"],
        products_before=F.lit(1),
        revenue_before=F.col("revenue"),
    )
    share_before = F.try_divide("revenue_before", F.lit(totals["revenue_before"]))
    return ranked.select(
        "product_id",
        "revenue",
        F.expr("products_before + 1 AS revenue_rank"),
        share_before.alias("share_before"),
        F.when(share_before < a_threshold, "A")
        .when(share_before < b_threshold, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def compute_discount_depth(
    purchases: DataFrame, product_snapshots: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the discount from the list price as of the sale date, per brand, month and channel.

    Purchases missing a unit price or list price are excluded. Free items count as a 100% discount.
    """
    daily_sales = (
        filter_parsed(purchases, "unit_price >= 0")
        .groupBy("product_id", "transaction_date", "channel")
        .agg(F.sum("quantity").alias("units"), F.expr(f"sum({REVENUE}) AS paid"))
    )
    priced_sales = join_as_of_day(
        daily_sales,
        "transaction_date",
        product_snapshots,
        "product_id",
        "product_retail_price",
    )
    return (
        lookup_join(
            priced_sales.filter("product_retail_price > 0"),
            products.select("product_id", "product_brand"),
            ["product_id"],
        )
        .groupBy("product_brand", _sales_month(), "channel")
        .agg(
            F.sum("units").alias("units"),
            F.expr("sum(units * product_retail_price) AS list_value"),
            F.sum("paid").alias("paid"),
        )
        .withColumn("discount", F.expr("1 - paid / list_value"))
    )


def _sales_month() -> Column:
    return trunc_to_month("transaction_date").alias("sales_month")
