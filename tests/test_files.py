"""Round-trip tests for files and INSERT scripts. The edge-case and malformed strings are synthetic."""

from datetime import date, datetime

import pytest

from tests import samples
from tests.comparison import assert_same_rows, records, sorted_rows
from tests.samples import EDGE_CASE_TEXTS, booking, client
from tripledger.schema import BOOKINGS, CLIENTS, TRIPS
from tripledger.sources.files import FORMATS, load_table, save_table


@pytest.mark.parametrize("file_format", FORMATS)
def test_file_round_trip_preserves_all_values(
    spark, database, configure, tmp_path, file_format
):
    cities = [*EDGE_CASE_TEXTS, "", None, '""', " ", "\n", "\r", "\0", "\ufeffx", ","]
    dates = [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    timestamps = [
        datetime(2023, 3, 26, 2, 30),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999999),
    ]
    db = database(
        travellers=[
            client(n, wallet="0.10", city=city, birth_date=dates[n % 3])
            for n, city in enumerate(cities)
        ],
        bookings=[
            booking(n, None, booked_at=timestamp)
            for n, timestamp in enumerate(timestamps)
        ],
        trips=[samples.trip(None, None)] * 2,
    )
    for table in (CLIENTS, BOOKINGS, TRIPS):
        configure({"spark.sql.session.timeZone": "Europe/Paris"})
        save_table(db[table.name], str(tmp_path / table.name), file_format)
        configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
        loaded_df = load_table(spark, table, str(tmp_path / table.name), file_format)
        assert_same_rows(records(loaded_df), records(db[table.name]))


def test_read_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "trips.csv").write_text("trip_id,client_id\n1,nobody\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        load_table(spark, TRIPS, str(tmp_path / "trips.csv"), "csv").collect()
