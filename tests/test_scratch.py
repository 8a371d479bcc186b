"""Intermediate tables are written to the shared directory, and cleanup deletes only those the library created."""

from types import SimpleNamespace

import pytest

from tripledger.session import run_in_parallel
from tripledger.sources.scratch import (
    materialize,
    materialize_sequentially,
    new_scratch_path,
    scratch_scope,
    get_shared_root,
)


@pytest.fixture
def session(spark, tmp_path):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    new_session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return new_session


def test_scratch_scope_deletes_only_its_own_tables(spark, session, tmp_path):
    preexisting_df = materialize(spark.range(3))
    (tmp_path / "theirs.txt").write_text("not ours")

    with scratch_scope(session):
        tables = run_in_parallel(
            session, lambda n_rows: materialize(session.range(0, n_rows, 1, 1)), [1, 2]
        )
        assert [table.count() for table in tables] == [1, 2]
        assert len(list(tmp_path.rglob("*.parquet"))) == 2

    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "theirs.txt"
    ]
    assert preexisting_df.count() == 3
    assert new_scratch_path(session, "export").startswith(
        f"file:{tmp_path}/tripledger/scratch-"
    )


def test_materialize_sequentially_keeps_only_latest_result(session, tmp_path):
    def add_one(df):
        file_counts.append(len(list(tmp_path.rglob("*.parquet"))))
        return materialize(df).selectExpr("id + 1 AS id")

    file_counts = []
    result_df = materialize_sequentially(session.range(0, 1, 1, 1), [add_one] * 3)
    assert (
        result_df.first().id,
        file_counts,
        len(list(tmp_path.rglob("*.parquet"))),
    ) == (3, [0, 1, 1], 1)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
