"""Tests for report edge cases and report publishing."""

import pytest
from tests.comparison import records, sorted_rows
from tests.samples import booking, client, detail, trip
from tripledger import Warehouse, open_folder
from tripledger.operators import reports
from tripledger.plans.publishing import REPORT_MANIFEST, publish_reports

TWO_CLIENT_TABLES = {
    "travellers": [client(1), client(2)],
    "trips": [trip(1, 1), trip(2, 2)],
    "bookings": [booking(1, 1), booking(2, 2, price=None)],
}


@pytest.mark.parametrize(
    ("activities", "qualified"),
    [([], [1, 2]), ([1, 1], [1]), ([1, 2], []), ([1, None], [])],
)
def test_clients_with_every_activity(database, activities, qualified):
    db = database(
        **TWO_CLIENT_TABLES,
        activity_bookings=[detail("A", booking_id) for booking_id in activities]
    )
    assert sorted_rows(
        reports.clients_with_every_activity(db).where("qualifies"), "client_id"
    ) == [(n,) for n in qualified]


def test_null_total_ranks_first(database):
    ranking_df = reports.client_spend_ranking(database(**TWO_CLIENT_TABLES))
    assert sorted_rows(ranking_df, "position", "client_id", "total_spent") == [
        (1, 2, None),
        (2, 1, 100),
    ]


def test_null_tier_count_is_zero_and_top_wallet_includes_ties(database):
    same_name_clients = [
        client(n, "ELITE", "50", last_name="Same", first_name="Name") for n in (1, 2)
    ]
    db = database(
        travellers=[
            *same_name_clients,
            client(3, "ELITE", None),
            client(4, None, "999"),
            client(5, None),
        ]
    )
    assert sorted_rows(reports.clients_per_tier(db)) == [(None, 0), ("ELITE", 3)]
    assert sorted_rows(reports.top_wallet_clients(db)) == [("Same", "Name", 50)] * 2


def test_republishing_overwrites_all_reports_even_with_empty_results(
    spark, odd_dir, empty_dir, tmp_path
):
    output = Warehouse(spark, tmp_path)
    assert (
        publish_reports(open_folder(spark, odd_dir), output).where("n_rows > 0").count()
        == 7
    )
    manifest_df = publish_reports(open_folder(spark, empty_dir), output)
    report_names = sorted(output.snapshot().keys() - {REPORT_MANIFEST})
    assert len(report_names) == 8 and output.manifest().version == 2
    assert sorted_rows(manifest_df) == [(name, 0, None) for name in report_names]
    for name in report_names:
        (folder,) = output.manifest().tables[name].parts
        assert (
            spark.read.parquet(output.folder.locate(folder)).columns
            == output.snapshot()[name].columns
        )
