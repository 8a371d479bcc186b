"""Apply a single stream of inserts and updates to all eight tables, and journal the effect of each row.

A warehouse has a single writer, so separate insert and update streams would have to alternate, and a booking
could earn cashback at a stale tier. Instead, each batch is replayed as one log. The tables hold all the state
that later batches need: the values, and the ``seq`` of the update that set each one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripledger.database import Changes, Database
from tripledger.plans.changelog import replay_changes
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming.logs import CHANGE_LOG
from tripledger.streaming.runner import start_job

CHANGE_JOURNAL = "change_journal"


def stream_change_log(
    warehouse: Warehouse, stream: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Apply ``CHANGE_LOG`` rows that arrive in ``seq`` order. Updates may be redelivered in any later batch.

    The final tables and journal match a single ``replay_changes`` of the full log, regardless of batch boundaries.
    """
    return start_job(warehouse, CHANGE_LOG.name, stream, replay_and_journal, interval)


def replay_and_journal(db: Database, log: DataFrame) -> Changes:
    """Replay one batch and journal its ``Replay.effects``, which exclude redelivered updates, in the same commit."""
    replay = replay_changes(db, CHANGE_LOG.split(log))
    return replay.append(CHANGE_JOURNAL, replay.effects())
