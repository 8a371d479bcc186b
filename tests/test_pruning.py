"""Data skipping: a small batch reads only the parts of the stored tables that cover its key ranges."""

import re
from random import Random

import pytest

from tests.comparison import total_bytes_read, physical_plan, sorted_rows
from tests.samples import PLANS, booking, client, detail_request, feed, provider, trip
from tripledger import Changes, Warehouse, open_folder
from tripledger.frames import local_frame
from tripledger.operators.admission import screen_bookings
from tripledger.operators.lookups import get_lookup_tables
from tripledger.operators.reports import trip_bookings
from tripledger.plans.loads import replay_log
from tripledger.scaling import ranges
from tripledger.scaling.ranges import (
    MAX_LISTED_KEYS,
    MAX_IN_LISTS,
    MAX_RANGES,
    filter_by_key_ranges,
)
from tripledger.schema import BOOKING_FEED, BOOKINGS, CLIENTS, TRIPS
from tripledger.sources.layout import TableLayout
from tripledger.streaming.inbox import Inbox
from tripledger.streaming.loads import stream_bookings


@pytest.fixture
def counted_reads(configure):
    """Configure Spark so that ``total_bytes_read`` counts the bytes requested by the Parquet reader."""
    # Vectored reads would bypass the counters. They fetch exact ranges, so the fallback reader must not read ahead.
    configure({"parquet.hadoop.vectored.io.enabled": False})
    configure({"fs.file.impl.disable.cache": True, "io.file.buffer.size": 512})
    # Each split reads a footer, so avoid splitting these small files.
    configure({"spark.sql.files.minPartitionNum": 1})


def generate_table_df(spark, table, n_rows, **column_exprs):
    """Generate rows for ``table`` from SQL expressions over the row number ``id``. Unspecified columns are null."""
    columns = (
        f"CAST({column_exprs.get(field.name, 'NULL')} AS {field.type}) AS {field.name}"
        for field in table.fields
    )
    return spark.range(n_rows).selectExpr(*columns)


@pytest.mark.parametrize("list_length", [10, 128])
def test_max_size_key_list_returns_only_matching_rows(
    spark, configure, tmp_path, list_length
):
    configure({"spark.sql.parquet.pushdown.inFilterThreshold": list_length})
    spark.range(-9, 50_000).write.parquet(str(tmp_path / "ids"))
    expected_ids = sorted(
        Random(1).sample(
            range(-9, 50_000), min(MAX_LISTED_KEYS, MAX_IN_LISTS * list_length) - 2
        )
    )
    keys_df = local_frame(
        spark,
        [(key,) for key in (None, -(2**63), *expected_ids, 2**63 - 1)],
        "id bigint",
    )
    assert sorted_rows(
        filter_by_key_ranges(spark.read.parquet(str(tmp_path / "ids")), keys_df, "id")
    ) == [(key,) for key in expected_ids]


def measure_scattered_batch_io(
    spark, write_folder, folder, n_rows: int, n_keys: int
) -> dict[str, int]:
    """Return the bytes read by ``screening`` and the bytes ``read`` and ``written`` by a full, unsettled micro-batch.

    Each generated table has ``n_rows`` rows. Half of the batch's booking ids already exist, and all of its ids are
    scattered across the key range.
    """
    rng = Random(n_rows)
    booking_ids = [
        2 * base_id + n % 2
        for n, base_id in enumerate(rng.sample(range(n_rows), n_keys))
    ]
    rows = feed(
        *(booking(booking_id, rng.randrange(n_rows)) for booking_id in booking_ids)
    )
    data_dir = write_folder(subscription_plans=PLANS, booking_feed=rows)
    client_id_expr = f"pmod(xxhash64(id), {n_rows})"
    tables = {
        "travellers": generate_table_df(
            spark, CLIENTS, n_rows, client_id="id", wallet="id % 999", tier="'PLUS'"
        ),
        "trips": generate_table_df(
            spark, TRIPS, n_rows, trip_id="id", client_id=client_id_expr
        ),
        "bookings": generate_table_df(
            spark, BOOKINGS, n_rows, booking_id="2 * id", booked_at="'2023-01-01'"
        ),
    }
    warehouse = Warehouse(spark, folder).adopt(data_dir)
    warehouse.run(lambda _: Changes.replacing(tables))

    bytes_before = total_bytes_read(spark)
    screening = screen_bookings(
        warehouse.snapshot(), open_folder(spark, data_dir)["booking_feed"]
    )
    screening_bytes = total_bytes_read(spark) - bytes_before
    expected = sorted(
        (booking_id, "accepted" if booking_id % 2 else "duplicate")
        for booking_id in booking_ids
    )
    assert sorted_rows(screening.rows, "booking_id", "outcome") == expected

    inbox = Inbox(spark, folder / "inbox", BOOKING_FEED.ddl)
    inbox.deliver(open_folder(spark, data_dir)["booking_feed"])
    bytes_before = total_bytes_read(spark)
    size_before = warehouse.folder.size("tables")
    stream_bookings(warehouse, inbox.stream(), settle_every=2).awaitTermination()
    batch_io = {
        "read": total_bytes_read(spark) - bytes_before,
        "written": warehouse.folder.size("tables") - size_before,
    }
    assert warehouse.snapshot()["bookings"].count() == n_rows + n_keys // 2
    return {"screening": screening_bytes, **batch_io}


def test_scattered_ids_read_under_3x_the_bytes_on_10x_larger_tables(
    spark, write_folder, tmp_path, counted_reads
):
    small_io, large_io = (
        measure_scattered_batch_io(
            spark, write_folder, tmp_path / str(n_rows), n_rows, n_keys=200
        )
        for n_rows in (200_000, 2_000_000)
    )
    for metric, max_growth in (("screening", 3), ("read", 3), ("written", 1.2)):
        assert large_io[metric] < max_growth * small_io[metric], (small_io, large_io)


def test_trip_lookup_skips_most_data_after_compacting_into_trip_bands(
    spark, tmp_path, counted_reads
):
    hashed_columns = {
        "trip_id": "pmod(xxhash64(id), 4000)",
        "price": "pmod(hash(id), 99999)",
        "provider_id": "hash(id, 1)",
    }
    bookings_df = generate_table_df(
        spark,
        BOOKINGS,
        400_000,
        booking_id="id",
        booked_at="'2023-01-01'",
        **hashed_columns,
    )
    warehouse = Warehouse(spark, tmp_path, rewrite_bytes=0, file_rows=12_500)
    warehouse.run(lambda _: Changes().replace("bookings", bookings_df))

    def measure_fraction_read(*trip_ids):
        trip_ids_df = local_frame(
            spark, [(trip_id,) for trip_id in trip_ids], "trip_id bigint"
        )
        expected = sorted_rows(bookings_df.where(bookings_df.trip_id.isin(*trip_ids)))
        bytes_before = total_bytes_read(spark)
        assert (
            sorted_rows(trip_bookings(warehouse.snapshot(), trip_ids_df))
            == expected
            != []
        )
        (part,) = warehouse.manifest().tables["bookings"].parts
        return (total_bytes_read(spark) - bytes_before) / warehouse.folder.size(part)

    # Each trip has about 100 bookings with uncorrelated ids, so nearly every booking id range contains one of them.
    assert measure_fraction_read(7, 3333) > 0.8
    warehouse.compact(["bookings"], TableLayout(trip_bands=16))
    assert measure_fraction_read(7, 3333) < 0.25


def test_bloom_filters_prune_small_trip_lookup_when_file_ranges_overlap(
    spark, tmp_path, counted_reads
):
    hashed_columns = {
        "trip_id": "pmod(xxhash64(id), 100000)",
        "price": "pmod(hash(id), 99999)",
        "provider_id": "hash(id)",
    }
    bookings_df = generate_table_df(
        spark,
        BOOKINGS,
        200_000,
        booking_id="id",
        booked_at="'2023-01-01'",
        **hashed_columns,
    )
    warehouse = Warehouse(spark, tmp_path, file_rows=5000)
    warehouse.run(lambda _: Changes().replace("bookings", bookings_df))
    (part,), trip_id = (
        warehouse.manifest().tables["bookings"].parts,
        bookings_df.first().trip_id,
    )
    bytes_before = total_bytes_read(spark)
    assert sorted_rows(trip_bookings(warehouse.snapshot(), trip_id)) == sorted_rows(
        bookings_df.where(f"trip_id = {trip_id}")
    )
    assert total_bytes_read(spark) - bytes_before < 0.4 * warehouse.folder.size(part)


def test_key_ranges_cover_all_keys_and_exclude_widest_gaps(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_LISTED_KEYS", MAX_RANGES)
    clustered_keys = [
        1000 * cluster + offset
        for cluster in range(MAX_RANGES - 2)
        for offset in (0, 2)
    ]
    keys_df = local_frame(
        spark,
        [(key,) for key in (None, -(2**63), *clustered_keys, 2**63 - 1)],
        "id bigint",
    )
    assert sorted_rows(
        filter_by_key_ranges(spark.range(-9, 50_000), keys_df, "id")
    ) == [
        (1000 * cluster + offset,)
        for cluster in range(MAX_RANGES - 2)
        for offset in range(3)
    ]
    assert filter_by_key_ranges(
        spark.range(9), keys_df.where("id IS NULL"), "id"
    ).isEmpty()


def test_screening_recent_ids_reads_similar_bytes_on_10x_larger_table(
    spark, write_folder, warehouse_of, counted_reads
):
    data_dir = write_folder(
        subscription_plans=PLANS,
        travellers=[client(1)],
        providers=[provider(n, "H") for n in range(3)],
        trips=[trip(0, 1)],
        booking_feed=feed(booking(1, 0, 1), booking(0, 0, 1)),
        detail_feed=feed(detail_request("H", 0), detail_request("H", 1), first_seq=3),
    )
    source = open_folder(spark, data_dir)
    byte_counts = []
    feeds = {name: source[name] for name in ("booking_feed", "detail_feed")}
    for n_bookings in (240_000, 2_400_000):
        history_df = spark.range(0, n_bookings, 1, 2).selectExpr(
            "-1000 * id + sign(id) * abs(hash(id) % 999)",
            "timestamp_ntz'2023-01-01'",
            *("10", "1", "0"),
            "-1000 * (id DIV 4) - sign(id DIV 4) * abs(hash(id DIV 4) % 999)",
            "abs(hash(id) % 3)",
        )
        typed_df = history_df.select(
            *(
                history_df[n].cast(field.type).alias(field.name)
                for n, field in enumerate(BOOKINGS.fields)
            )
        )
        warehouse = warehouse_of(data_dir)
        warehouse.run(lambda _, df=typed_df: Changes().replace("bookings", df))
        plan = physical_plan(
            get_lookup_tables(warehouse.snapshot(), feeds["booking_feed"])["bookings"]
        )
        assert re.search(r"PushedFilters: \[[^]]*In\(booking_id, \[0,1\]\)", plan)

        bytes_before = total_bytes_read(spark)
        load = replay_log(warehouse.snapshot(), feeds)
        byte_counts.append(total_bytes_read(spark) - bytes_before)
        warehouse.run(lambda _, load=load: load)
        assert sorted_rows(load.screenings[BOOKINGS].rows, "seq", "outcome") == [
            (1, "accepted"),
            (2, "duplicate"),
        ]
        assert warehouse.snapshot()["hotel_bookings"].count() == 2
    assert byte_counts[1] < 1.5 * byte_counts[0], byte_counts
