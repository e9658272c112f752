"""Tests for the CLI and the bundled configuration files."""

import re
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import write_files
from tests.comparing import assert_rows_equal
from tillhouse import cli
from tillhouse.deployment import Deployment
from tillhouse.jobs import STREAMS
from tillhouse.lake.lakehouse import LAYERS, Lakehouse
from tillhouse.plans.sales import MissingPriceWarning
from tillhouse.registry import QUERIES
from tillhouse.settings import DEFAULT_RULES, Settings
from tools.publish_samples import publish

CONF_DIR = Path(__file__).parent.parent / "conf"


def test_table_names_use_catalog_and_environment():
    settings = Deployment.load(
        CONF_DIR / "cluster.toml", environment="dev", catalog="other"
    ).settings
    assert settings.root == "hdfs:///retail/dev/lake"
    assert settings.table_name("gold_fact_sales") == "other.dev_gold.fact_sales"
    assert settings.table_name("bronze_regions") == "other.dev_bronze.bronze_regions"
    assert (
        settings.rules_for("orders") == DEFAULT_RULES["orders"]
        and settings.rules_for("stores") == {}
    )


def test_loads_spark_conf_from_config_file():
    conf = Deployment.load(CONF_DIR / "cluster.toml", environment="dev").spark_conf()
    assert conf["spark.checkpoint.dir"] == "hdfs:///retail/dev/scratch"


def test_rejects_period_with_end_before_start():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["repair-fact", "2025-07-31..2025-07-01", "--config", "lake.toml"]
        )


def test_job_requires_only_secrets_for_its_source(monkeypatch):
    # The URI is a placeholder.
    monkeypatch.setenv("MONGODB_URI", "mongodb://db.example")
    monkeypatch.delenv("KAFKA_SERVERS", raising=False)
    deployment = Deployment.load(CONF_DIR / "cluster.toml")
    assert deployment.documents().options["connection.uri"] == "mongodb://db.example"
    assert "db.example" not in repr(deployment.documents())
    with pytest.raises(ValueError, match="KAFKA_SERVERS"):
        deployment.broker()


def test_rejects_unknown_partition_period():
    with pytest.raises(ValueError, match="fortnight"):
        Settings("lake", partition_period="fortnight")


def test_lakehouse_load_and_repair_end_to_end(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TILLHOUSE_HOME", str(tmp_path))
    schema_overrides = "".join(
        f'{layer} = "{layer}_{uuid.uuid4().hex}"\n' for layer in LAYERS
    )
    write_files(
        tmp_path,
        {
            "lake.toml": f"{(CONF_DIR / 'local.toml').read_text()}\n[schemas]\n{schema_overrides}",
            "landing/transactions/a.csv": "transaction_date,store_id,quantity\n2020-01-01,1,2\n2020-01-01,1,2\n",
            "landing/stores/a.csv": "store_id,store_name,store_region,country\n1,First,NA,Nowhere\n",
            **{
                f"landing/{entity}/.keep": ""
                for entity in ("returns", "regions", "calendar")
            },
            "collections/products/a.json": '{"_id": "p", "product_id": 1}',
            "collections/customers/a.json": '{"_id": "c", "customer_id": 1, "member_card": "Normal"}',
        },
    )
    lake = Lakehouse(spark, Deployment.load(tmp_path / "lake.toml").settings)

    def run_cli(*args):
        cli.main([*args, "--config", str(tmp_path / "lake.toml")], spark)

    def read_pos_sales():
        pos_sales_df = lake.read("gold_fact_sales").filter(
            "year(transaction_date) = 2020"
        )
        return pos_sales_df.select(
            "transaction_date", "total_quantity_sold", "total_revenue"
        )

    publish(
        spark, Deployment.load(tmp_path / "lake.toml"), orders=30, inventory=20, seed=1
    )
    with pytest.warns(MissingPriceWarning):
        run_cli("load-and-refresh")
    assert_rows_equal(read_pos_sales(), [(date(2020, 1, 1), 4, 0.0)])

    second_day_files = {
        "landing/transactions/b.csv": "transaction_date,quantity,product_price\n2020-01-02,1,3.5\n",
        "collections/customers/a.json": '{"_id": "c", "customer_id": 1, "member_card": "Golden"}',
    }
    write_files(tmp_path, second_day_files)
    for _ in range(2):
        run_cli("load-and-refresh")
        assert_rows_equal(
            read_pos_sales(), [(date(2020, 1, 1), 4, None), (date(2020, 1, 2), 1, 3.5)]
        )
    assert_rows_equal(
        lake.read("silver_customers_scd2").select("member_card"),
        [("Normal",), ("Golden",)],
    )
    assert_rows_equal(
        lake.read("gold_dim_customers").select("member_card"), [("Golden",)]
    )

    run_cli("repair-fact", "2020-01-01..2020-01-01")
    assert_rows_equal(
        read_pos_sales(), [(date(2020, 1, 1), 2, None), (date(2020, 1, 2), 1, 3.5)]
    )

    for job in (
        "merge-products",
        "archive-topics",
        "dead-letters",
        "replay-dead-letters",
        "refresh-returns",
        "status",
    ):
        run_cli(job)
    run_cli("live-orders", "--seconds", "1")
    run_cli("stream", *STREAMS)
    expected_counts = {
        "silver_orders": 30,
        "silver_enriched_orders": 30,
        "bronze_inventory_raw": 20,
        "bronze_dead_letters": 0,
    }
    assert_rows_equal(lake.row_counts(list(expected_counts)), expected_counts.items())

    run_cli("report", "store_demand_forecast", "--period", "2020-01-01..2020-01-07")
    assert_rows_equal(
        lake.read("gold_store_demand_forecast").agg(F.min("forecast_date")),
        [(date(2020, 1, 8),)],
    )
    run_cli("show", "gold_store_demand_forecast", "--rows", "1")
    with pytest.raises(ValueError, match="takes no period"):
        run_cli("report", "sales_by_store", "--period", "2020-01-01..2020-01-07")
    assert lake.read("audit_log").filter("status = 'FAILED'").isEmpty()


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)` \| (?:job|report) ",
        (CONF_DIR.parent / "docs/queries.md").read_text(),
        re.M,
    )
    assert documented == list(QUERIES)


def test_queries_are_listed_and_run_by_name(spark, data_dir, tmp_path, capsys):
    cli.main(["queries"])
    assert "expectation_metrics" in capsys.readouterr().out
    cli.main(
        ["query", "expectation_metrics", data_dir, "--output", str(tmp_path / "out")],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
