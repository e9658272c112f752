"""Tests that compare the generic operators with brute-force results on random data with one hot key."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import assert_rows_equal, parse_utc, collect_sorted_rows
from tillhouse.operators import history, itemsets, rules
from tillhouse.operators.as_of import join_as_of_day, join_as_of_time
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.lookup import Lookup, lookup_join
from tillhouse.operators.rows import latest_per_key
from tillhouse.operators.running_totals import with_prefix_sums
from tillhouse.operators.skew import HotKeys
from tillhouse.operators.timelines import (
    BlockedTimeline,
    Timeline,
    apply_over_timelines,
)
from tillhouse.settings import DEFAULT_RULES


@pytest.fixture
def rng():
    return random.Random(11)


def generate_skewed_key(rng):
    return rng.choice([0, rng.randrange(30), rng.choice([None, rng.randrange(30)])])


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_detects_hot_key_with_few_false_positives(spark, hot_key):
    df = spark.range(90_000).selectExpr(f"IF(id % 3 = 0, {hot_key}, id) AS k")
    non_hot_df, hot_df = HotKeys(df, ["k"]).separate(df)
    assert non_hot_df.filter(f"k <=> {hot_key}").isEmpty()
    assert 30_000 <= hot_df.count() == 90_000 - non_hot_df.count() < 31_000


def test_uniform_small_and_empty_tables_have_no_hot_keys(spark):
    for df in (
        spark.range(90_000),
        spark.range(100).selectExpr("1 AS id"),
        spark.range(0),
    ):
        assert not HotKeys(df, ["id"])


def test_latest_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    df = create_df(
        spark,
        "k int, v string, t int",
        [(1, "old", 1), (1, None, 2), (1, "timeless", None), (None, "x", 1)],
    )
    assert_rows_equal(latest_per_key(df, ["k"], ["t"]), [(1, None, 2), (None, "x", 1)])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_regular_join(spark, as_if_large, rng, how):
    df = create_df(
        spark, "k int, n int", [(generate_skewed_key(rng), n % 200) for n in range(900)]
    )
    lookup_df = create_df(
        spark,
        "k bigint, label string",
        [(k, f"{k}{c}") for k in (None, *range(20)) for c in "ab"],
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, ["k"], how),
        collect_sorted_rows(df.join(lookup_df, "k", how)),
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, as_if_large, hot_key
):
    df = spark.range(3000).selectExpr(f"IF(id % 3 = 0, {hot_key}, id) AS k", "id")
    joined_df = lookup_join(
        df, spark.range(3000).toDF("k").withColumn("v", F.lit(1)), ["k"]
    )
    assert max_partition_size(joined_df) < 700


def test_salt_is_stable_under_floating_point_rounding(spark, as_if_large):
    def get_partition_ids(revenue):
        df = spark.range(500).select(
            "id", F.lit(7).alias("k"), F.lit(revenue).alias("revenue")
        )
        return collect_sorted_rows(
            lookup_join(df, spark.range(10).toDF("k"), ["k"]).select(
                "id", F.spark_partition_id()
            )
        )

    assert get_partition_ids(0.1 + 0.2 + 0.3) == get_partition_ids(0.3 + 0.2 + 0.1)


def test_broadcast_eligibility_uses_measured_size_in_bytes(spark):
    assert Lookup(
        spark.range(100).withColumn("text", F.repeat(F.lit("x"), 10)), ["id"]
    ).fits_broadcast
    assert not Lookup(
        spark.range(100).withColumn("text", F.repeat(F.lit("x"), 1 << 20)), ["id"]
    ).fits_broadcast


@pytest.fixture
def series(rng):
    """Return (key, position, value) rows ordered by position, with mostly null values."""
    return [
        (generate_skewed_key(rng), t, rng.choice([t, *[None] * 9])) for t in range(600)
    ]


@pytest.fixture(params=[None, 1, 25, 1000], ids="blocks of {}".format)
def timeline(request, spark):
    return (
        BlockedTimeline(["k"], "t", F.expr(f"t DIV {request.param}"))
        if request.param
        else Timeline(["k"], "t")
    )


def test_with_previous_crosses_block_boundaries(spark, series, timeline):
    last_by_key, expected = {}, []
    for key, t, _ in series:
        expected.append((t, last_by_key.get(key)))
        last_by_key[key] = t
    df = create_df(spark, "k int, t int, v int", series)
    assert_rows_equal(
        timeline.with_previous(df, ["t"]).selectExpr("t", "previous.t AS p"), expected
    )
    gaps_df = timeline.with_previous(df, ["t"], where="t - previous.t > 3")
    assert_rows_equal(
        gaps_df.select("t"),
        [(t,) for t, prev_t in expected if prev_t is not None and t - prev_t > 3],
    )


def test_fill_forward_crosses_block_boundaries(spark, series, timeline):
    last_by_key, expected = {}, []
    for key, t, value in series:
        last_by_key[key] = last_by_key.get(key) if value is None else value
        expected.append((key, t, last_by_key[key]))
    df = create_df(spark, "k int, t int, v int", series)
    assert_rows_equal(timeline.fill_forward(df, "v"), expected)


def test_hot_key_timeline_is_distributed_across_partitions(spark, session_conf):
    session_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 999) AS k", "timestamp_seconds(id * 60) AS t", "id"
    )
    lagged_df = apply_over_timelines(
        df,
        ["k"],
        "t",
        lambda part_df, timeline: timeline.with_previous(part_df, ["id"]),
    )
    assert max_partition_size(lagged_df.filter("previous.id IS NOT NULL")) < 15_000
    assert_rows_equal(
        lagged_df.groupBy(F.expr("id - previous.id")).count(),
        [(None, 667), (3, 29_999), (999, 59_334)],
    )


@pytest.fixture(params=["as they are", "as if large"])
def any_size(request):
    if request.param == "as if large":
        request.getfixturevalue("as_if_large")


def test_join_as_of_day_uses_latest_snapshot_per_day(spark):
    prices = [
        ("2025-01-02 01:00", 1.0),
        ("2025-01-04 01:00", 2.0),
        ("2025-01-04 23:00", 3.0),
        ("2025-01-06", None),
    ]
    snapshots = [(1, "a", parse_utc(timestamp), price) for timestamp, price in prices]
    catalog_df = create_df(
        spark, "k int, _id string, snapshot_at timestamp, price double", snapshots
    )
    days_df = create_df(
        spark, "k int, day date", [(1, date(2025, 1, day)) for day in range(1, 7)]
    )
    joined_df = join_as_of_day(days_df, "day", catalog_df, "k", "price").select(
        F.day("day"), "price"
    )
    assert_rows_equal(joined_df, enumerate([None, 1.0, 1.0, 3.0, 3.0, None], start=1))


def test_join_as_of_time_uses_latest_event_at_or_before_timestamp(spark, any_size, rng):
    def generate_timestamp():
        return parse_utc("2025-01-01") + timedelta(minutes=10 * rng.randrange(60))

    events = [(generate_skewed_key(rng), generate_timestamp(), n) for n in range(80)]
    probes = [
        (generate_skewed_key(rng), rng.choice([None, *[generate_timestamp()] * 9]))
        for _ in range(300)
    ]

    def find_expected_match(key, timestamp):
        candidates = [
            (t, n)
            for k, t, n in events
            if key is not None and timestamp and k == key and t <= timestamp
        ]
        return max(candidates)[1] if candidates else None

    probes_df = create_df(spark, "k int, t timestamp", probes)
    joined_df = join_as_of_time(
        probes_df, create_df(spark, "k int, t timestamp, n int", events), ["k"], "t"
    )
    assert_rows_equal(
        joined_df, [(*probe, find_expected_match(*probe)) for probe in probes]
    )


def test_prefix_sums_span_partitions_and_break_ties(spark, as_if_large, rng):
    rows = sorted(
        ((generate_skewed_key(rng) or 5, n) for n in range(500)),
        key=lambda row: (-row[0], row[1]),
    )
    sums_df, totals = with_prefix_sums(
        create_df(spark, "v int, n int", rows), [F.desc("v"), "n"], before=F.col("v")
    )
    prefix_sums = list(accumulate((value for value, _ in rows), initial=0))
    assert_rows_equal(
        sums_df, [(*row, prefix_sum) for row, prefix_sum in zip(rows, prefix_sums)]
    )
    assert totals == {"before": prefix_sums[-1]}


def test_connected_components_of_long_chains_stars_and_cycles(spark, rng):
    nodes = rng.sample(range(-500, 500), 700)
    chain = nodes[:300]
    star = nodes[300:600]
    cyclic = nodes[600:]
    ordered = list(range(1000, 1130))
    edges = [
        *pairwise(chain),
        *pairwise(cyclic),
        *pairwise(ordered),
        *((star[0], node) for node in star),
    ]
    edges += [tuple(rng.sample(cyclic, 2)) for _ in range(200)]
    expected = [
        (node, min(group))
        for group in (chain, star, cyclic, ordered)
        for node in group
        if node != min(group)
    ]
    assert_rows_equal(
        find_component_roots(
            create_df(spark, "x bigint, y bigint", edges * 2), "x", "y"
        ),
        expected,
    )


@pytest.fixture
def baskets(rng):
    small_baskets = [set(rng.sample(range(12), rng.randint(1, 6))) for _ in range(120)]
    large_baskets = [
        set(rng.sample(range(400), size)) for size in (400, 90, 60, 50, 40)
    ]
    return [*small_baskets, *[{1, 2, 3, 4, 5}] * 60, *large_baskets]


def create_basket_items_df(spark, baskets):
    rows = [
        (str(basket_id), item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    return create_df(spark, "basket string, item bigint", rows)


def test_frequent_itemsets_of_every_size(spark, baskets):
    candidates = (
        list(items) for size in range(1, 13) for items in combinations(range(12), size)
    )
    supports = [
        (items, sum(basket.issuperset(items) for basket in baskets))
        for items in candidates
    ]
    assert_rows_equal(
        itemsets.frequent_itemsets(create_basket_items_df(spark, baskets), 6),
        [row for row in supports if row[1] >= 6],
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pair_counts_are_exact_for_oversized_and_tiled_baskets(
    spark, monkeypatch, baskets, min_baskets
):
    monkeypatch.setattr(itemsets, "TILE_ITEMS", 8)
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    assert_rows_equal(
        itemsets.frequent_pairs(create_basket_items_df(spark, baskets), min_baskets),
        expected,
    )


def test_scd2_creates_new_version_only_on_change(spark):
    states = [
        (1, "A", 1),
        (1, "A", 2),
        (1, "B", 3),
        (1, "A", 5),
        (2, None, 1),
        (2, None, 2),
        (2, "a", 4),
    ]
    invalid_states = [(None, "A", 1), (3, "A", None)]
    assert_rows_equal(
        history.build_scd2(
            create_df(spark, "k int, v string, t int", states + invalid_states),
            ["k"],
            "t",
        ),
        [
            (1, "A", 1, 3),
            (1, "B", 3, 5),
            (1, "A", 5, None),
            (2, None, 1, 4),
            (2, "a", 4, None),
        ],
    )


def test_scd2_with_tied_timestamps_matches_brute_force(spark, any_size, rng):
    states = [
        (generate_skewed_key(rng), rng.randrange(3), rng.choice("AB"), rng.randrange(8))
        for _ in range(600)
    ]
    deduped = {
        (key, t): (rank, value)
        for key, rank, value, t in sorted(row for row in states if row[0] is not None)
    }
    expected = []
    for (key, t), state in sorted(deduped.items()):
        if not expected or expected[-1][:3] != [key, *state]:
            if expected and expected[-1][0] == key:
                expected[-1][-1] = t
            expected.append([key, *state, t, None])
    df = create_df(spark, "k int, rank int, v string, t int", states)
    assert_rows_equal(
        history.build_scd2(df, ["k"], "t", tie_break=["rank"]), map(tuple, expected)
    )


def test_rules_treat_null_as_failure(spark):
    # The email addresses are synthetic.
    rows = [
        (1, 5, "a@example.com"),
        (2, -1, "no_at_sign"),
        (3, 0, "c@example.com"),
        (4, None, None),
    ]
    df = create_df(spark, "id int, quantity int, email string", rows)
    rule_set = {**DEFAULT_RULES["transactions"], **DEFAULT_RULES["customers"]}
    assert_rows_equal(
        rules.count_rule_results(df, "d", rule_set),
        [("d", "valid_quantity", 1, 3), ("d", "valid_email", 2, 2)],
    )
    assert_rows_equal(rules.keep_valid(df, rule_set).select("id"), [(1,)])
    assert_rows_equal(
        rules.keep_invalid(df, rule_set).select("id", "failed_rules"),
        [
            (2, "valid_quantity,valid_email"),
            (3, "valid_quantity"),
            (4, "valid_quantity,valid_email"),
        ],
    )


def test_empty_rule_set_treats_all_rows_as_valid(spark):
    df = spark.range(3)
    assert rules.keep_valid(df, {}).count() == 3
    assert (
        rules.keep_invalid(df, {}).isEmpty()
        and rules.count_rule_results(df, "d", {}).isEmpty()
    )
