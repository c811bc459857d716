import json
import random
import time
from itertools import count

import pyarrow.parquet as pq
import pytest

from tallymill.plans.ledger.owners import get_current_owners
from tallymill.plans.ledger.queries import CONTRACTS
from tallymill.sources.catalog import read_table
from tallymill.sources.filesystem import Location
from tallymill.sources.literals import create_literal_df
from tallymill.sources.scratch import materialize
from tallymill.sources.stored_table import StoredTable
from tallymill.streaming.ledger import BalanceTracker, OwnerTracker, TransferIngest
from tallymill.streaming.runner import KeyedTable, read_parquet_stream, start_stream
from tallymill.streaming.status import StatusPublisher
from tests.brute_force.ledger import coin_accounts, ingested_transfers
from tests.brute_force.stakes import status_rows
from tests.support import Tables, assert_same_rows, session_settings

TICK = 1708628400


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def deliver(spark, odd_dir, tmp_path, monkeypatch):
    """Stream a table to a job in three shuffled batches, with a crash and restart right after the second write."""

    def run(job_factory, table_name: str, sink_attr: str, write_method: str):
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
        input_dir.mkdir()

        def process_batch(job, batch_index: int):
            pq.write_table(
                table.take(shuffled_indices[batch_index::3]),
                input_dir / f"{batch_index}.parquet",
            )
            job.start(
                read_parquet_stream(
                    spark, str(input_dir), table_name, files_per_batch=1
                )
            ).awaitTermination()
            return job

        job = process_batch(job_factory(), 0)
        original_write = getattr(getattr(job, sink_attr), write_method)

        def write_then_fail(*args):
            original_write(*args)
            raise RuntimeError("power cut")

        monkeypatch.setattr(getattr(job, sink_attr), write_method, write_then_fail)
        with pytest.raises(Exception, match="power cut"):
            process_batch(job, 1)
        return process_batch(job_factory(), 2)

    return run


def test_transfers_are_ingested_exactly_once(spark, tmp_path, odd_dir, deliver):
    job = deliver(
        lambda: TransferIngest(spark, tmp_path), "chain_logs", "table", "append"
    )
    assert_same_rows(job.table.read(), ingested_transfers(Tables(odd_dir)))


def test_streaming_owners_match_batch_result(spark, tmp_path, odd_dir, deliver):
    owners_df = deliver(
        lambda: OwnerTracker(spark, tmp_path, CONTRACTS),
        "token_transfers",
        "table",
        "upsert",
    ).table.read()
    assert_same_rows(
        owners_df,
        get_current_owners(
            read_table(spark, odd_dir, "token_transfers"), CONTRACTS
        ).select(*owners_df.columns),
    )


def test_balances_apply_each_log_exactly_once(spark, tmp_path, odd_dir, deliver):
    job = deliver(
        lambda: BalanceTracker(spark, tmp_path), "chain_logs", "table", "upsert"
    )
    assert_same_rows(
        job.table.read(),
        [(*row[:3], row[-1]) for row in coin_accounts(Tables(odd_dir))],
    )


def test_status_includes_late_arriving_stakes(spark, tmp_path, odd_dir, deliver):
    job = deliver(
        lambda: StatusPublisher(spark, tmp_path, clock=lambda: TICK),
        "stakes",
        "counts",
        "upsert",
    )
    assert_same_rows(job.status.read(), status_rows(Tables(odd_dir).stakes, TICK))


def test_status_is_republished_on_ticks_without_new_data(spark, tmp_path, odd_dir):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        pq.read_table(f"{odd_dir}/stakes.parquet"), tmp_path / "inbox/all.parquet"
    )
    job = StatusPublisher(spark, tmp_path, clock=count(TICK, 60).__next__)
    query = job.start(
        read_parquet_stream(spark, f"{tmp_path}/inbox", "stakes"), interval="1 second"
    )
    deadline = time.monotonic() + 120
    while (
        query.isActive
        and len(job.messages.live_versions()) < 2
        and time.monotonic() < deadline
    ):
        time.sleep(0.2)
    query.stop()
    published = [
        json.loads(row.message)
        for row in job.messages.read().where("chain_id = 0").collect()
    ]
    assert sorted(message["timestamp"] for message in published)[:2] == [
        TICK,
        TICK + 60,
    ]


def test_keyed_table_compaction_removes_superseded_rows(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "key int, value int", ["key"], compact_after=2)
    for batch_id in range(4):
        table.upsert(
            create_literal_df(
                spark, [(None, batch_id), (batch_id, 0)], "key int, value int"
            ),
            batch_id,
        )
    assert_same_rows(table.read(), [(None, 3), (0, 0), (1, 0), (2, 0), (3, 0)])
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "00000004.full",
        "00000005.append",
    }


def test_append_compaction_bounds_directory_count_and_retains_previous_run_versions(
    spark, tmp_path
):
    StoredTable(spark, tmp_path).append(spark.range(1))
    table = StoredTable(spark, tmp_path, merge_every=3, keep_superseded=2)
    for batch_id in range(1, 29):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1))
        assert len(table.live_versions()) <= 7 and len(list(tmp_path.iterdir())) <= 12
    reopened = StoredTable(spark, tmp_path)
    assert_same_rows(reopened.read(), [(batch_id,) for batch_id in range(29)])
    assert len(reopened.live_versions()) == 3 and reopened.superseded() == [
        f"{tmp_path}/00000001.append"
    ]


def test_micro_batch_cleans_up_only_its_own_scratch_files(spark, tmp_path):
    existing_df = materialize(spark.range(3))
    files = []
    spark.range(3).toDF("c_custkey").write.parquet(f"{tmp_path}/inbox")
    stream_df = read_parquet_stream(spark, f"{tmp_path}/inbox", "customer")
    query = start_stream(
        stream_df,
        lambda df, _: files.extend(materialize(df).inputFiles()),
        tmp_path,
        None,
    )
    query.awaitTermination()
    assert files and not any(Location(spark, file).exists() for file in files)
    assert existing_df.count() == 3
