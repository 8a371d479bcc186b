"""Test that the skew-handling utilities match standard Spark results and balance rows across partitions."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparison import physical_plan, sorted_rows
from tests.samples import (
    PLANS,
    booking,
    client,
    detail,
    detail_request,
    feed,
    provider,
    trip,
)
from tripledger import open_folder
from tripledger.frames import local_frame
from tripledger.operators.checks import check_foreign_keys, check_primary_keys
from tripledger.operators.lookups import (
    SINCE,
    look_up,
    look_up_owner,
    look_up_provider,
    get_lookup_tables,
)
from tripledger.operators.loyalty import booking_cashback
from tripledger.operators.reports import activity_listing, trip_bookings
from tripledger.operators.spend import owned_bookings
from tripledger.scaling.components import build_star_edges, with_connected_component
from tripledger.scaling.joins import join_lookup, hybrid_skew_join
from tripledger.scaling.ordered import OrderedGroups, with_global_row_number
from tripledger.scaling.salting import salted_join, with_group_totals
from tripledger.scaling.skew import (
    flag_first_occurrences,
    has_hot_keys,
    find_large_keys,
    aggregate_for_skew_join,
)
from tripledger.schema import BOOKINGS, TRIPS
from tripledger.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from tripledger.sources.layout import TableLayout


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, a third of them with key 0. Some amounts are null, including the leading ones."""
    return spark.range(3000).selectExpr(
        "id AS seq",
        "if(id % 3 = 0, 0, 1 + id % 200) AS owner",
        "if(id < 600 OR id % 5 = 0, NULL, hash(id) % 100) AS amount",
    )


def test_detects_hot_keys_by_sampling(spark, configure):
    configure({MAX_GROUP_ROWS: 20_000})
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id % 20) AS owner")
    assert sorted_rows(find_large_keys(df, "owner")) == [(-1,)]
    assert has_hot_keys(df, "owner")
    assert not has_hot_keys(df.replace(-1, None), "owner")


def test_large_key_is_hot_only_if_larger_than_other_partitions(spark, configure):
    df = spark.range(300_000).selectExpr("id % 10 AS owner")
    configure({MAX_GROUP_ROWS: 20_000})
    assert not has_hot_keys(df, "owner")
    configure({"spark.sql.shuffle.partitions": 100})
    assert has_hot_keys(df, "owner")


def test_blockwise_aggregates_match_window_functions(skewed, configure):
    configure({MAX_GROUP_ROWS: 100})
    groups = OrderedGroups.of(skewed, "owner", ["seq"])
    assert groups.frame.where("owner = 0").select("block").distinct().count() >= 3
    result_df = (
        groups.so_far(total=(F.sum, "amount"))
        .earlier(peak=(F.max, "amount"))
        .later(next=(F.min, "seq"))
        .rows
    )
    window = "OVER (PARTITION BY owner ORDER BY seq ROWS BETWEEN {} AND {})".format
    assert sorted_rows(result_df) == sorted_rows(
        skewed,
        "*",
        f"sum(amount) {window('UNBOUNDED PRECEDING', 'CURRENT ROW')}",
        f"max(amount) {window('UNBOUNDED PRECEDING', '1 PRECEDING')}",
        f"min(seq) {window('1 FOLLOWING', '1 FOLLOWING')}",
    )


def test_duplicate_rows_are_numbered_across_blocks(spark, configure):
    configure({MAX_GROUP_ROWS: 100})
    duplicates_df = spark.range(500).selectExpr("id DIV 500 AS owner", "'same' AS text")
    groups = OrderedGroups.of(duplicates_df, "owner", ["text"], has_ties=True)
    assert groups.frame.select("block").distinct().count() > 1
    assert sorted_rows(groups.so_far(position=(F.sum, F.lit(1))).rows) == [
        (0, "same", n) for n in range(1, 501)
    ]


def test_global_row_numbers_are_consecutive_across_partitions(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    order_by = [F.desc_nulls_first("amount"), F.asc("seq")]
    expected = [
        (position, row.seq)
        for position, row in enumerate(skewed.orderBy(*order_by).collect(), start=1)
    ]
    assert (
        sorted_rows(with_global_row_number(skewed, order_by), "position", "seq")
        == expected
    )


@pytest.mark.parametrize("hot_keys", [False, True])
def test_flags_first_occurrence_per_key(skewed, monkeypatch, hot_keys):
    monkeypatch.setattr("tripledger.scaling.skew._SALTS", 16)
    flagged_df = flag_first_occurrences(
        skewed, "owner", F.isnotnull("amount"), hot_keys=hot_keys
    )
    assert (flagged_df.where("claim = 0").count() < 20) == hot_keys
    assert flagged_df.count() == 3000
    assert sorted_rows(flagged_df.where("is_first"), "owner", "seq") == sorted_rows(
        skewed.dropna().groupBy("owner").min("seq")
    )


def test_join_with_per_key_aggregates_supports_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )
    df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS owner"
    )
    joined_df = df.join(
        aggregate_for_skew_join(df, ["owner"], F.count("*").alias("n")), "owner"
    )
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in physical_plan(joined_df)


@pytest.fixture
def without_adaptive_help(configure):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            MAX_GROUP_ROWS: 100,
        }
    )


def max_partition_rows(df) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_and_null_join_keys_are_spread_across_partitions(
    spark, without_adaptive_help, how
):
    df = spark.range(3000).selectExpr(
        "id AS seq", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 200 END AS owner"
    )
    lookup_df = spark.range(150).selectExpr("id AS owner", "-id AS detail")
    for joined_df in (
        join_lookup(df, lookup_df, "owner", spread_by="seq", how=how),
        salted_join(df, lookup_df, ["owner"], spread_by=["seq"], how=how),
    ):
        assert sorted_rows(joined_df) == sorted_rows(df.join(lookup_df, "owner", how))
        assert max_partition_rows(joined_df) < 800


def test_booking_to_client_joins_stay_balanced_with_hot_trip(
    database, without_adaptive_help
):
    db = database(
        subscription_plans=PLANS,
        travellers=[client(n) for n in range(50)],
        trips=[trip(n, n % 50) for n in range(200)],
        bookings=[booking(n, n % 2 and n % 200) for n in range(3000)],
        activity_bookings=[detail("A", n) for n in range(3000)],
    )
    for joined_df in (
        owned_bookings(db),
        booking_cashback(db, db["bookings"]),
        activity_listing(db),
    ):
        assert sorted_rows(joined_df, "booking_id") == [(n,) for n in range(3000)]
        assert max_partition_rows(joined_df) < 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("crowded", ["0", "NULL", "999"])
def test_hybrid_join_balances_duplicates_with_matched_null_or_unmatched_key(
    spark, without_adaptive_help, how, crowded
):
    df = spark.range(0, 3000, 1, 8).selectExpr(
        f"if(id % 2 = 0, {crowded}, nullif(id % 200, 7)) AS owner"
    )
    lookup_df = spark.range(150).selectExpr("id AS owner", "-id AS detail")
    joined_df = hybrid_skew_join(df, lookup_df, "owner", how)
    assert sorted_rows(joined_df) == sorted_rows(df.join(lookup_df, "owner", how))
    assert max_partition_rows(joined_df) < 800


@pytest.fixture
def crowded_dir(write_folder, without_adaptive_help, configure):
    """Write large, skewed feeds: half the bookings reference trip 0 and half the detail rows reference booking 0."""
    configure({MAX_BROADCAST_ROWS: 0})
    return write_folder(
        subscription_plans=PLANS,
        travellers=[client(n, wallet=str(n)) for n in range(50)],
        providers=[provider(n, "AHT"[n % 3]) for n in range(90)],
        trips=[trip(n, n % 50) for n in range(200)],
        bookings=[booking(n, n % 2 and n % 200, n % 90) for n in range(3000)],
        booking_feed=feed(
            *(booking(n, n % 2 and n % 200) for n in range(3000)), first_seq=0
        ),
        detail_feed=feed(
            *(detail_request("A", n % 2 and n) for n in range(3000)), first_seq=0
        ),
    )


def test_large_feed_parent_and_grandparent_lookups_stay_balanced_with_hot_keys(
    spark, crowded_dir
):
    db = open_folder(spark, crowded_dir)
    booking_args, detail_args = (
        (db[name], get_lookup_tables(db, db[name]))
        for name in ("booking_feed", "detail_feed")
    )
    for joined_df, column, expected_fn in (
        (look_up(*booking_args, TRIPS, "client_id"), "client_id", lambda n: n % 50),
        (look_up_owner(*booking_args), "opening_wallet", lambda n: n % 50),
        (
            look_up(*detail_args, BOOKINGS, "provider_id"),
            "provider_id",
            lambda n: n % 90,
        ),
        (look_up_provider(*detail_args), "services", lambda n: "AHT"[n % 3]),
    ):
        assert sorted_rows(joined_df, "seq", column) == [
            (n, expected_fn(n % 2 and n)) for n in range(3000)
        ]
        assert max_partition_rows(joined_df) < 800


def test_hot_parent_is_unmatched_before_insert_and_bucketed_table_is_not_shuffled(
    spark, crowded_dir, warehouse_of
):
    warehouse = warehouse_of(crowded_dir)
    batch_df = open_folder(spark, crowded_dir)["booking_feed"]
    warehouse.compact(["trips"], TableLayout(buckets=8))
    db = warehouse.snapshot()
    db = db.with_tables(
        {"trips": db["trips"].withColumn(SINCE, F.when(F.col("trip_id") == 0, 1000))}
    )
    joined_df = look_up(batch_df, get_lookup_tables(db, batch_df), TRIPS, "client_id")
    assert sorted_rows(joined_df.where("NOT has_trip"), "seq", "client_id") == [
        (n, None) for n in range(0, 1000, 2)
    ]
    assert physical_plan(joined_df).count("Exchange hashpartitioning") == 1
    assert max_partition_rows(joined_df) < 800


def test_key_checks_report_hot_key_violations_in_balanced_partitions(
    spark, crowded_dir
):
    db = open_folder(spark, crowded_dir)
    skewed_key = F.when(F.col("seq") % 2 == 0, -1).otherwise(F.col("trip_id"))
    feeds = {
        "booking_feed": db["booking_feed"]
        .repartition("seq")
        .withColumns({"booking_id": skewed_key, "trip_id": skewed_key})
    }
    orphans_df = check_foreign_keys(db, feeds)
    duplicates_df = check_primary_keys(db, feeds).where("first_seq = 0")
    for violations_df, start_seq in ((orphans_df, 0), (duplicates_df, 2)):
        assert sorted_rows(violations_df, "seq") == [
            (n,) for n in range(start_seq, 3000, 2)
        ]
        assert max_partition_rows(violations_df) < 800


def test_star_edges_of_hot_group_are_spread_across_partitions(
    skewed, without_adaptive_help
):
    edges_df = build_star_edges(
        skewed.union(skewed).replace(7, None, "owner"), ["owner"], "seq"
    )
    window_rows = sorted_rows(
        skewed.where("owner <> 7"), "owner", "seq", "min(seq) OVER (PARTITION BY owner)"
    )
    assert sorted_rows(edges_df) == [
        (owner, seq, min_seq) for owner, seq, min_seq in window_rows if seq != min_seq
    ]
    assert max_partition_rows(edges_df) < 800


def test_group_totals_match_window_functions_without_partition_skew(
    skewed, without_adaptive_help
):
    totals_df = with_group_totals(
        skewed,
        ["owner"],
        spread_by=["seq"],
        total=(F.sum, "amount"),
        last=(F.max, "seq"),
    )
    expected = sorted_rows(
        skewed,
        "*",
        "sum(amount) OVER (PARTITION BY owner)",
        "max(seq) OVER (PARTITION BY owner)",
    )
    assert sorted_rows(totals_df) == expected and max_partition_rows(totals_df) < 800


@pytest.mark.parametrize("limit", [100, 100_000])
def test_connected_components_of_long_chain_star_and_isolated_nodes(
    spark, configure, limit
):
    configure({MAX_GROUP_ROWS: limit})
    chain = Random(1).sample(range(600), 600)
    star = [(600, n) for n in range(600, 900)]
    pairs = [[n, n + 1] for n in range(900, 990, 2)]
    edges_df = local_frame(
        spark, [*pairwise(chain), *star, *pairs], "a bigint, b bigint"
    )
    members = F.sort_array(F.collect_list("id")).alias("members")
    components_df = (
        with_connected_component(spark.range(1000), "id", edges_df)
        .groupBy("component")
        .agg(members)
    )
    actual = sorted(row.members for row in components_df.collect())
    assert actual == [
        list(range(600)),
        list(range(600, 900)),
        *pairs,
        *([n] for n in range(990, 1000)),
    ]
