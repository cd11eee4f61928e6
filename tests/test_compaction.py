from datetime import date
from unittest.mock import patch

import pytest

from fleetbeat.functions.times import DAY
from fleetbeat.jobs.compaction import PingHistory
from fleetbeat.schemas import PINGS_SCHEMA
from fleetbeat.sources.filesystem import AtomicFolder
from fleetbeat.sources.tables import AppendTable, RollingTable
from tests.support import make_ping, create_pings_df, collect_sorted


def open_history(spark, base_dir) -> PingHistory:
    return PingHistory(
        AppendTable(spark, base_dir / "pings", PINGS_SCHEMA), base_dir / "history"
    )


def land_pings(history: PingHistory, day_offset_by_seq: dict[int, int]) -> None:
    """Append each ping to the landing table as a separate batch."""
    rows = [
        make_ping(seq, seconds=day_offset * DAY)
        for seq, day_offset in day_offset_by_seq.items()
    ]
    pings_df = create_pings_df(history.landed.spark, rows)
    history.landed.append_each(pings_df, pings_df.seq)


def collect_seqs(pings_df) -> list[int]:
    return [seq for (seq,) in collect_sorted(pings_df, "seq")]


def test_compaction_rewrites_only_affected_partitions_into_one_file_each(
    spark, tmp_path
):
    history = open_history(spark, tmp_path)
    land_pings(history, {1: 0, 2: 0, 3: 1, 4: 1})
    history.compact()
    land_pings(history, {5: 0, 6: 2})
    for _ in range(2):
        open_history(spark, tmp_path).compact()

    files = tmp_path.glob("history/version=*/service_date=*/*.parquet")
    written_partitions = sorted(
        (file.parents[1].name[-1], file.parent.name[-2:]) for file in files
    )
    assert written_partitions == [("1", "07"), ("1", "08"), ("2", "07"), ("2", "09")]
    assert collect_seqs(history.read()) == [1, 2, 3, 4, 5, 6]
    partition_df = history.read([date(2022, 5, 7)])
    assert (
        collect_seqs(partition_df) == [1, 2, 5] and len(partition_df.inputFiles()) == 1
    )


def test_readers_see_each_ping_once_despite_failed_compaction(spark, tmp_path):
    history = open_history(spark, tmp_path)
    land_pings(history, {1: 0})
    history.compact()
    land_pings(history, {2: 0, 3: 1})
    pre_failure_df = history.read()
    with patch.object(AtomicFolder, "write_text", side_effect=OSError), pytest.raises(
        OSError
    ):
        history.compact()
    assert collect_seqs(history.read()) == [1, 2, 3] and history.spent_batches() == [
        "1"
    ]

    open_history(spark, tmp_path).compact()
    assert collect_seqs(history.read()) == collect_seqs(pre_failure_df) == [1, 2, 3]


def test_batch_cleanup_and_last_batch_retry_cause_no_loss_or_duplicates(
    spark, tmp_path
):
    history = open_history(spark, tmp_path)
    land_pings(history, {1: 0, 2: 0, 3: 0})
    history.compact()
    for batch in history.spent_batches():
        history.landed.withdraw(batch)
    land_pings(history, {3: 0, 4: 0})
    history.compact()
    assert history.landed.batches() == ["3", "4"] and collect_seqs(history.read()) == [
        1,
        2,
        3,
        4,
    ]


def test_live_rolling_table_can_be_compacted(spark, tmp_path):
    live_table = RollingTable(spark, tmp_path / "pings", PINGS_SCHEMA, "ingest_time")
    for seq in (1, 2):
        live_table.append(create_pings_df(spark, [make_ping(seq)]), str(seq))
        live_table.compact()
    history = open_history(spark, tmp_path)
    history.compact()
    assert (
        collect_seqs(history.read()) == [1, 2] and len(history.read().inputFiles()) == 1
    )
