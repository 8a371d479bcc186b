"""Test that a corrupt record does not affect the other rows in its file. The corrupt files are synthetic."""

import pytest

from tests.comparison import sorted_rows
from tests.samples import client, trip
from tripledger.plans.loads import QUARANTINED_RECORDS, load_delivery
from tripledger.schema import BOOKING_FEED
from tripledger.sources.deliveries import read_delivery

TIME = "2023-10-01 08:00:00"
CORRUPT_RECORDS = {
    "csv": {
        2: f"2,{TIME},20,2023-05-01,100,1,0,1",
        3: f'3,{TIME},30,2023-05-01,"two\nlines {"x" * 5000}",1,0,1,,x',
        4: "4,never,40,2023-05-01,100,1,0,1,",
        5: f"5,{TIME},fifty,2023-05-01,100,1,0,1,",
    },
    "json": {
        12: f'{{"seq": 12, "received_at": "{TIME}", "booking_id": 10',
        13: f'{{"seq": 13, "received_at": "{TIME}",x}}',
        14: '{"received_at": "never", "seq": 14}',
        None: "<html>",
    },
}


@pytest.fixture
def delivery(spark, tmp_path):
    valid_prefix = f'{{"seq": 15, "received_at": "{TIME}", "booking_id": 20, "booked_at": "2023-05-01", "trip_id": 1'
    files = {
        "csv": [
            ",".join(BOOKING_FEED.columns),
            f"1,{TIME},10,2023-05-01,100,1,0,1,",
            *CORRUPT_RECORDS["csv"].values(),
            f'6,{TIME},60," a ""b""\\\r\n",,,,1,',
        ],
        "json": [
            *CORRUPT_RECORDS["json"].values(),
            valid_prefix + ', "price": "50"}',
            '{"seq": 16, "booking_id": 70}',
        ],
    }
    for file_format, lines in files.items():
        (tmp_path / f"booking_feed.{file_format}").write_bytes(
            "\n".join(lines).encode()
        )
    return read_delivery(spark, str(tmp_path))


def test_corrupt_records_are_excluded_regardless_of_column_pruning(delivery):
    assert delivery.feeds["booking_feed"].count() == 3
    assert sorted_rows(delivery.feeds["booking_feed"], "seq") == [(1,), (6,), (15,)]
