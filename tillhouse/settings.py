"""Deployment settings: storage root, table names, data quality rules and table layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from string import Template

# Rule name -> SQL predicate that a valid row must satisfy.
Rules = Mapping[str, str]

# Quality rules per dataset, used unless overridden in the configuration.
DEFAULT_RULES: Mapping[str, Rules] = {
    "transactions": {"valid_quantity": "quantity > 0"},
    "orders": {
        "valid_order_id": "order_id IS NOT NULL",
        "valid_quantity": "quantity > 0",
    },
    "inventory": {"valid_stock": "stock_level >= 0"},
    "returns": {"valid_quantity": "quantity > 0"},
    "customers": {"valid_email": "email LIKE '%@%'"},
}


@dataclass(frozen=True)
class Settings:
    """Configuration for a lakehouse.

    Jobs reference each table by a key prefixed with its layer, such as ``silver_orders``.

    Attributes:
        root: Shared directory for tables and job checkpoints.
        catalog: Catalog in which the tables are registered.
        environment: Name of the deployment, such as ``dev`` or ``prod``.
        schemas: Layer -> schema name override. Defaults to the layer name.
        tables: Table key -> fully qualified name, for tables that are not named after their key.
        rules: Dataset -> its quality rules.
        key_buckets: Number of partitions for new tables that are updated by key.
        partition_period: Partition granularity for new tables that are updated by date: day, week or month.
        batch_bytes: Input size limit per micro-batch for file streams, in bytes.
        table_format: File format for new tables: parquet or orc.
        price_column: Column of the POS feed that holds the unit price paid.
    """

    root: str
    catalog: str = "spark_catalog"
    environment: str = "dev"
    schemas: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, str] = field(default_factory=dict)
    rules: Mapping[str, Rules] = field(default_factory=lambda: DEFAULT_RULES)
    key_buckets: int = 8
    partition_period: str = "month"
    batch_bytes: int = 1 << 40
    table_format: str = "parquet"
    price_column: str = "product_price"

    def __post_init__(self) -> None:
        if self.partition_period not in ("day", "week", "month"):
            raise ValueError(
                f"partition_period must be day, week or month, not {self.partition_period!r}"
            )
        if self.table_format not in ("parquet", "orc"):
            raise ValueError(
                f"table_format must be parquet or orc, not {self.table_format!r}"
            )

    def table_name(self, key: str) -> str:
        """Return the fully qualified table name, substituting ``${catalog}`` and ``${environment}``."""
        layer = key.split("_", 1)[0]
        name = self.tables.get(
            key, f"{self.catalog}.{self.schemas.get(layer, layer)}.{key}"
        )
        return Template(name).substitute(
            catalog=self.catalog, environment=self.environment
        )

    def rules_for(self, dataset: str) -> Rules:
        """Return a dataset's rules, or an empty mapping if none are configured."""
        return self.rules.get(dataset, {})
