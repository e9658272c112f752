"""Publish synthetic order and inventory events to smoke-test or load-test a deployment.

    python -m tools.publish_samples --config conf/local.toml

Values are derived from a hash of the seed, field name and row number. Unlike ``rand`` and ``uuid``, this keeps the
rows deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

import argparse
import secrets
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.deployment import Deployment
from tillhouse.ingest.topics import publish_events
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.session import build_session

# Inclusive (min, max) range of each integer field.
FIELD_RANGES = {
    "product_id": (1, 1559),
    "customer_id": (1, 10280),
    "store_id": (1, 500),
    "quantity": (1, 10),
    "days_in_stock": (0, 9),
    "stock_level": (0, 499),
    "reorder_threshold": (10, 59),
    "restock_flag": (0, 1),
}
PRICE_LIMIT = 100.0


def publish(
    spark: SparkSession, deployment: Deployment, orders: int, inventory: int, seed: int
) -> None:
    """Publish the given numbers of order and inventory events to the deployment's topics."""
    now = datetime.now(UTC)
    events = {
        "orders": sample_orders(spark, orders, seed, now),
        "inventory": sample_inventory(spark, inventory, seed, now),
    }
    publish_events(Lakehouse(spark, deployment.settings), deployment.broker(), events)


def sample_orders(
    spark: SparkSession, count: int, seed: int, now: datetime
) -> DataFrame:
    """Return ``count`` order events placed at ``now``."""
    today = F.lit(now.astimezone(UTC).date())
    return spark.range(count).select(
        _generate_uuid("order_id", seed),
        today.cast("string").alias("transaction_date"),
        F.date_sub(today, _generate_integer("days_in_stock", seed, "int"))
        .cast("string")
        .alias("stock_date"),
        _generate_integer("product_id", seed, "long"),
        _generate_integer("customer_id", seed, "long"),
        _generate_integer("store_id", seed, "long"),
        _generate_integer("quantity", seed, "int"),
        (_hash_mod("unit_price", seed, 1 << 40) * (PRICE_LIMIT / (1 << 40))).alias(
            "unit_price"
        ),
        _build_event_timestamp(now),
    )


def sample_inventory(
    spark: SparkSession, count: int, seed: int, now: datetime
) -> DataFrame:
    """Return ``count`` inventory events reported at ``now``."""
    return spark.range(count).select(
        _generate_uuid("event_id", seed),
        _generate_integer("store_id", seed, "long"),
        _generate_integer("product_id", seed, "long"),
        _generate_integer("stock_level", seed, "int"),
        _generate_integer("reorder_threshold", seed, "int"),
        _generate_integer("restock_flag", seed, "boolean"),
        _build_event_timestamp(now),
    )


def _hash_mod(field: str, seed: int, modulus: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), "id"), F.lit(modulus))


def _generate_integer(field: str, seed: int, sql_type: str) -> Column:
    min_value, max_value = FIELD_RANGES[field]
    return (
        (min_value + _hash_mod(field, seed, max_value - min_value + 1))
        .cast(sql_type)
        .alias(field)
    )


def _generate_uuid(field: str, seed: int) -> Column:
    digest = F.md5(F.concat_ws(":", F.lit(seed), F.lit(field), "id"))
    return F.regexp_replace(
        digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    ).alias(field)


def _build_event_timestamp(now: datetime) -> Column:
    return F.lit(now.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S.%f")).alias(
        "event_timestamp"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--config", required=True, help="the deployment's TOML file")
    parser.add_argument("--orders", type=int, default=1000)
    parser.add_argument("--inventory", type=int, default=500)
    parser.add_argument(
        "--seed",
        type=int,
        default=secrets.randbits(31),
        help="the same seed gives the same events",
    )
    args = parser.parse_args()
    target = Deployment.load(args.config)
    publish(
        build_session("sample events", conf=target.spark_conf()),
        target,
        args.orders,
        args.inventory,
        args.seed,
    )
