import hashlib
import re

import pytest

from tallymill.plans.ledger import balances, blocks, queries
from tallymill.plans.ledger.events import decode_arguments, decode_logs
from tallymill.plans.ledger.keccak import keccak256
from tallymill.plans.ledger.layouts import KNOWN_EVENTS, EventLayout, layouts_from_abi
from tallymill.plans.ledger.sync import TRANSFER_SCHEMA, Ledger
from tallymill.sources.catalog import TABLES, read_table
from tallymill.sources.literals import create_literal_df
from tests.brute_force import ledger as brute_force
from tests.odd_tables import TOPICS, wallet, words
from tests.support import (
    Tables,
    assert_same_rows,
    get_final_plan,
    plan_of,
    normalize_rows,
    written_frames,
)

TOKEN_COLUMNS = [
    "contract",
    "token_id",
    "owner_address",
    "ship_class",
    "ship_name",
    "hull_type",
]
OTHER_COLUMNS = ["registry_id", "status", "total_reward", "books", "attrs"]


@pytest.fixture
def table(spark, odd_dir):
    return lambda name: read_table(spark, odd_dir, name)


@pytest.fixture
def open_ledger(spark, table, tmp_path):
    initial_tables = {
        "transfers": table("token_transfers"),
        "registry": table("token_registry"),
    }
    return lambda: Ledger(
        spark, tmp_path, queries.CONTRACTS, **initial_tables, start_position=4_200_000
    )


@pytest.mark.parametrize(
    ("stopped", "write"),
    [("transfers", "append"), ("positions", "replace"), ("registry", "replace")],
)
def test_interrupted_write_does_not_lose_or_duplicate_rows(
    open_ledger, table, odd_dir, monkeypatch, stopped, write
):
    def interrupt_write(df, **options):
        raise InterruptedError

    ledger = open_ledger()
    monkeypatch.setattr(getattr(ledger, stopped), write, interrupt_write)
    with pytest.raises(InterruptedError):
        ledger.run(table("chain_logs"), table("token_reports"))
    assert set(ledger.scan_positions().values()) == {
        4_900_000 if stopped == "registry" else 4_200_000
    }

    ledger = open_ledger()
    ledger.run(table("chain_logs"), table("token_reports"))
    assert ledger.scan_positions() == {"hull": 4_900_000, "ship": 4_900_000}
    keys = ledger.transfers.read().select("contract", "transaction_hash", "log_index")
    assert_same_rows(
        keys, [row[:3] for row in brute_force.transfer_sync(Tables(odd_dir))]
    )
    tokens = ledger.registry.read().select(*TOKEN_COLUMNS)
    assert_same_rows(
        tokens, [row[:6] for row in brute_force.token_ledger_run(Tables(odd_dir))]
    )


def test_sync_resumes_from_saved_position(open_ledger, table, odd_dir):
    logs = table("chain_logs")
    for head_block in (4_100_000, 4_200_003, 4_900_000, 4_300_000):
        open_ledger().sync_transfers(logs.where(logs.block_number <= head_block))
    synced_df = (
        open_ledger()
        .transfers.read()
        .where("synced_to IS NOT NULL")
        .select("block_number", "synced_to")
    )
    expected_blocks = [
        row[5] for row in brute_force.transfer_sync(Tables(odd_dir)) if row[-1]
    ]
    assert_same_rows(
        synced_df,
        [
            (block, 4_200_003 if block <= 4_200_003 else 4_900_000)
            for block in expected_blocks
        ],
    )
    assert set(open_ledger().scan_positions().values()) == {4_900_000}


def test_incremental_refresh_recomputes_only_tokens_with_new_transfers(
    open_ledger, table, odd_dir
):
    logs = table("chain_logs")
    reports = table("token_reports")
    open_ledger().run(logs.where(logs.block_number <= 4_200_003), reports)

    def get_recomputed_tokens(step) -> set[tuple]:
        with written_frames() as written:
            tokens = step(open_ledger()).select(*TOKEN_COLUMNS, "last_block")
        assert_same_rows(
            tokens, [row[:7] for row in brute_force.token_ledger_run(Tables(odd_dir))]
        )
        [owners] = [
            df
            for dfs in written.values()
            for df in dfs
            if df.columns[3:] == ["last_block"]
        ]
        return set(normalize_rows(owners.select("contract", "token_id")))

    recomputed = get_recomputed_tokens(lambda ledger: ledger.run(logs, reports))
    new_transfers = open_ledger().transfers.read().where("synced_to = 4900000")
    assert recomputed == set(
        normalize_rows(new_transfers.select("contract", "token_id"))
    )
    assert not get_recomputed_tokens(lambda ledger: ledger.refresh_tokens(reports))
    assert recomputed < get_recomputed_tokens(
        lambda ledger: ledger.refresh_tokens(reports, full=True)
    )


def test_late_arriving_transfers_update_registry(spark, open_ledger, table):
    def append_and_refresh(*transfers: tuple) -> list[tuple]:
        rows = [
            (
                "ship",
                f"0x{block}",
                token,
                "Transfer",
                0,
                block,
                None,
                to,
                token,
                0,
                None,
            )
            for token, block, to in transfers
        ]
        open_ledger().transfers.append(create_literal_df(spark, rows, TRANSFER_SCHEMA))
        tokens = (
            open_ledger()
            .refresh_tokens(table("token_reports"))
            .where("token_id BETWEEN 901 AND 903")
        )
        return sorted(
            normalize_rows(tokens.select("token_id", "owner_address", "is_new"))
        )

    assert append_and_refresh((901, 500, "a"), (902, 500, "a")) == [
        (901, "a", True),
        (902, "a", True),
    ]
    older_newer_and_unseen = (901, 400, "b"), (902, 600, "b"), (903, 1, "b")
    assert append_and_refresh(*older_newer_and_unseen) == [
        (901, "a", False),
        (902, "b", False),
        (903, "b", True),
    ]


def test_backfill_respects_block_range_and_recovers_from_interruption(
    open_ledger, table, odd_dir
):
    logs = table("chain_logs")
    reports = table("token_reports")
    open_ledger().refresh_tokens(reports)
    # Simulate a first attempt that is interrupted between its two writes.
    recovered_count = open_ledger().rescan(logs, 4_200_000, 4_800_000).count()
    tokens = open_ledger().backfill(logs, reports, 4_200_000, 4_800_000)
    expected = list(
        brute_force.token_ledger_backfill(Tables(odd_dir), 4_200_000, 4_200_000)
    )
    assert recovered_count == sum(row[-1] for row in expected) > 0
    assert_same_rows(
        tokens.select(*TOKEN_COLUMNS[:3], "previous_owner", "is_new"),
        [row[:5] for row in expected],
    )
    assert (
        open_ledger().transfers.read().count()
        == table("token_transfers").count() + recovered_count
    )
    assert set(open_ledger().scan_positions().values()) == {4_200_000}


@pytest.mark.parametrize("step", [Ledger.refresh_tokens, Ledger.repair_from_reports])
def test_registry_steps_preserve_other_columns_and_are_idempotent(
    open_ledger, table, step
):
    ledger = open_ledger()
    before = table("token_registry")
    step(ledger, table("token_reports"))
    after = ledger.registry.read()
    assert (
        before.select(*OTHER_COLUMNS).exceptAll(after.select(*OTHER_COLUMNS)).isEmpty()
    )
    assert (
        after.select("registry_id").dropna().distinct().count()
        == after.count()
        > before.count()
    )
    step(open_ledger(), table("token_reports"))
    assert_same_rows(open_ledger().registry.read(), after)


def test_repair_logs_owner_changes(open_ledger, table, odd_dir):
    ledger = open_ledger()
    ledger.repair_from_reports(table("token_reports"))
    changed = [
        row for row in brute_force.token_remote_refresh(Tables(odd_dir)) if row[-1]
    ]
    assert_same_rows(
        ledger.owner_changes.read(), [(*row[:2], row[-2], row[2]) for row in changed]
    )


def test_decode_logs_applies_filters_and_pushes_down_block_range(table, odd_dir):
    decoded = decode_logs(
        table("chain_logs"),
        event="Transfer",
        contracts=[wallet("A1")],
        from_block=4_200_001,
        to_block=4_300_000,
    )
    expected = [
        row
        for row in brute_force.log_decode(Tables(odd_dir))
        if row[3:5] == (wallet("a1"), "Transfer")
    ]
    assert_same_rows(
        decoded, [row for row in expected if 4_200_001 <= row[2] <= 4_300_000]
    )
    assert "GreaterThanOrEqual(block_number,4200001)" in get_final_plan(decoded)


def test_decode_logs_with_contract_abi(spark):
    inputs = [
        ("flags", "bool[2]", False),
        ("to", "address[]", False),
        ("kind", "uint8", True),
    ]
    event = {
        "name": "Gift",
        "inputs": [dict(zip(["name", "type", "indexed"], item)) for item in inputs],
    }
    layouts = layouts_from_abi(
        [event | {"type": "event"}, event | {"type": "function"}]
    )
    topics = ["0x" + keccak256(b"Gift(bool[2],address[],uint8)").hex(), "0x" + words(3)]
    log = (
        "0x1",
        0,
        1,
        None,
        0,
        "0xC",
        topics,
        "0x" + words(0, 5, 96, 2, wallet("aa"), wallet("bb")),
    )
    decoded = decode_logs(
        create_literal_df(spark, [log], TABLES["chain_logs"].schema), layouts
    )
    values = ("3", "false,true", f"{wallet('aa')},{wallet('bb')}")
    assert normalize_rows(decoded) == [
        ("0x1", 0, 1, "0xc", "Gift", ("kind", "flags", "to"), values)
    ]


def test_decodes_all_integer_and_bytes_widths(spark):
    cases = []
    for size in range(1, 33):
        half_range, word = 2 ** (8 * size - 1), int.from_bytes(bytes(range(200, 232)))
        cases += [
            (f"uint{8 * size}", value, value < 2 * half_range and str(value))
            for value in (2 * half_range - 1, 2**256 - 1)
        ]
        signed_values = [
            0,
            -1,
            -half_range,
            half_range - 1,
            *([-half_range - 1, half_range] if size < 32 else []),
        ]
        cases += [
            (f"int{8 * size}", value, -half_range <= value < half_range and str(value))
            for value in signed_values
        ]
        cases.append((f"bytes{size}", word, "0x" + bytes(range(200, 200 + size)).hex()))
    layouts = {
        abi_type: EventLayout.parse(f"Set({abi_type})") for abi_type, _, _ in cases
    }
    logs = [
        (
            "0x1",
            log_index,
            1,
            None,
            0,
            "0xc",
            [layouts[abi_type].topic],
            "0x" + words(value % 2**256),
        )
        for log_index, (abi_type, value, _) in enumerate(cases)
    ]
    decoded = decode_arguments(
        create_literal_df(spark, logs, TABLES["chain_logs"].schema),
        list(layouts.values()),
    )
    assert_same_rows(
        decoded,
        [("0x1", n, 0, "Set", "", text) for n, (*_, text) in enumerate(cases) if text],
    )


def test_flattens_tuples_and_logs_unsupported_events(spark, caplog):
    components = [{"name": "a", "type": "int8"}, {"name": "b", "type": "bool"}]
    pair = {"name": "pair", "type": "tuple", "components": components}
    events = [
        {"name": "Odd", "inputs": [{"name": "x", "type": "nosuchtype"}]},
        {"name": "Hidden", "inputs": [], "anonymous": True},
        {
            "name": "Grant",
            "inputs": [
                pair,
                {"name": "role", "type": "string", "indexed": True},
                {"type": "bytes"},
            ],
        },
    ]
    layouts = layouts_from_abi([event | {"type": "event"} for event in events])
    assert (
        "Odd is unusable: cannot decode the type 'nosuchtype'" in caplog.text
        and "Hidden" in caplog.text
    )
    topics = [
        "0x" + keccak256(b"Grant((int8,bool),string,bytes)").hex(),
        "0x" + words(0xAB),
    ]
    log = (
        "0x1",
        0,
        1,
        None,
        0,
        "0xc",
        topics,
        "0x" + words(2**256 - 2, 1, 96, 2) + "FF00",
    )
    decoded = decode_arguments(
        create_literal_df(spark, [log, log], TABLES["chain_logs"].schema), layouts
    )
    expected = [
        (0, "pair.a", "-2"),
        (1, "pair.b", "true"),
        (2, "role", topics[1]),
        (3, "", "0xff00"),
    ]
    assert_same_rows(decoded.select("position", "arg_name", "arg_value"), expected)


def test_holdings_filter_by_account_and_contract(table, odd_dir):
    rows = brute_force.account_holdings(Tables(odd_dir))
    account, contract = rows[0][:2]
    expected = [row[:-1] for row in rows if row[:2] == (account, contract)]
    result = balances.compute_holdings(
        table("chain_logs"), [account.upper()], [contract.upper()]
    )
    assert_same_rows(result, [(*row, len(expected)) for row in expected])


def test_topics_match_signature_hashes():
    assert {layout.name: layout.topic for layout in KNOWN_EVENTS} == TOPICS
    for size in (0, 135, 136, 300):
        assert (
            keccak256(b"x" * size, padding=0x06)
            == hashlib.sha3_256(b"x" * size).digest()
        )


@pytest.mark.parametrize(
    "arguments", ["", "(int7 x)", "(uint x)", "(bytes33 indexed x)", "(uint256[][] x)"]
)
def test_rejects_undecodable_signatures(arguments):
    with pytest.raises(ValueError):
        EventLayout.parse(f"Gift{arguments}")


def test_account_transactions_filter_by_account_and_block_range(table):
    result = blocks.get_account_transactions(
        table("chain_logs"), [wallet("D2")], from_block=4_300_000, to_block=4_300_000
    )
    assert set(normalize_rows(result.select("account", "block_number"))) == {
        (wallet("d2"), 4_300_000)
    }


def make_transfer_logs(spark, transfers):
    """Build synthetic fungible token transfer logs from (hash, log index, block, contract, sender, receiver) tuples."""

    def make_log(transaction_hash, log_index, block, contract, *parties):
        topics = [TOPICS["Transfer"], *("0x" + party * 32 for party in parties)]
        return (
            transaction_hash,
            log_index,
            block,
            None,
            0,
            contract,
            topics,
            "0x" + "01" * 32,
        )

    return create_literal_df(
        spark,
        [make_log(*transfer) for transfer in transfers],
        TABLES["chain_logs"].schema,
    )


def shuffle_keys(df) -> list[list[str]]:
    """Return the hash partitioning columns of each shuffle in the plan, from the last shuffle to the first."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", plan_of(df))
    ]


def test_account_transactions_use_single_shuffle(scattered):
    logs = make_transfer_logs(
        scattered, [(f"t{i}", 0, 1, "a", "d1", "d2") for i in range(1000)]
    )
    assert shuffle_keys(blocks.get_account_transactions(logs)) == [["transaction_hash"]]
    assert shuffle_keys(blocks.get_account_transactions(logs, [wallet("d1")])) == [
        ["account", "transaction_hash"]
    ]


def test_account_transactions_avoid_window_on_skewed_transaction_hash(scattered):
    logs = make_transfer_logs(
        scattered, [("shared", i, 1, "a", "d1", f"e{i % 2}") for i in range(1000)]
    )
    result = blocks.get_account_transactions(logs)
    assert "Window" not in plan_of(result)
    expected = [(wallet("d1"), 1000, 0), (wallet("e0"), 0, 500), (wallet("e1"), 0, 500)]
    assert_same_rows(result.select("account", "sent", "received"), expected)


@pytest.mark.parametrize("is_hot", [False, True])
def test_account_transactions_handle_duplicates_nulls_and_repeated_log_keys(
    scattered, monkeypatch, is_hot
):
    monkeypatch.setattr(blocks, "has_hot_key", lambda df, keys: is_hot)
    transfers = [
        *[("t", 0, 7, "a", "d1", "d2")] * 3,
        ("t", 0, 7, "a", "d1", "d3"),
        ("t", 0, 6, "A", "d1", "d2"),
        ("t", 1, 7, "b", "d1", "d1"),
        *[("t", None, None, None, "d1", "00")] * 2,
        *[(None, None, None, None, "00", "d1")] * 2,
    ]
    assert_same_rows(
        blocks.get_account_transactions(make_transfer_logs(scattered, transfers)),
        [
            (wallet("d1"), "t", 6, None, 5, 1, 2),
            (wallet("d2"), "t", 6, None, 0, 2, 1),
            (wallet("d3"), "t", 7, None, 0, 1, 1),
            (wallet("d1"), None, None, None, 0, 1, 0),
        ],
    )


def test_block_summaries_shuffle_hashes_once_and_split_skewed_block(scattered):
    rows = [(f"t{index // 3}", index, 7) for index in range(900)]
    logs = create_literal_df(
        scattered, rows, "transaction_hash string, log_index int, block_number bigint"
    )
    summaries = blocks.summarise_blocks(logs)
    assert shuffle_keys(summaries) == [
        ["block_number"],
        ["block_number", "transaction_hash"],
    ]
    assert_same_rows(summaries, [(7, 300, 900)])


def test_block_summaries_avoid_window_on_skewed_transaction_hash(scattered):
    rows = [("huge", index, 7) for index in range(900)]
    logs = create_literal_df(
        scattered, rows, "transaction_hash string, log_index int, block_number bigint"
    )
    summaries = blocks.summarise_blocks(logs)
    assert "Window" not in plan_of(summaries)
    assert_same_rows(summaries, [(7, 1, 900)])


@pytest.mark.parametrize("is_hot", [False, True])
def test_block_summaries_handle_duplicates_nulls_and_repeated_log_keys(
    scattered, monkeypatch, is_hot
):
    monkeypatch.setattr(blocks, "has_hot_key", lambda df, keys: is_hot)
    keys = [
        ("a", 0, 1),
        ("a", 1, 1),
        ("b", 1, 1),
        ("a", None, 1),
        (None, 0, 1),
        (None, None, 2),
        ("a", 0, 3),
    ]
    rows = [*keys, *keys, ("a", 0, None)]
    logs = create_literal_df(
        scattered, rows, "transaction_hash string, log_index int, block_number bigint"
    )
    assert_same_rows(
        blocks.summarise_blocks(logs), [(1, 2, 5), (2, 0, 1), (3, 1, 1), (None, 1, 1)]
    )
    assert_same_rows(
        blocks.summarise_block_runs(logs, 2),
        [(1, 2, 2, 6, 1), (3, 1, 1, 1, 3), (None, 1, 1, 1, None)],
    )


def test_scan_ranges_salt_skewed_contract(scattered):
    columns = ["string(id) AS transaction_hash", "0 AS log_index", "id AS block_number"]
    logs = scattered.range(6000).selectExpr(
        *columns, "string(if(id % 3 = 0, 0, id)) AS address"
    )
    ranges = blocks.plan_scan_ranges(
        logs, blocks.get_initial_scan_positions(logs), step=3000
    )
    assert "_salt" in plan_of(ranges)
    assert_same_rows(
        ranges.where("address = '0'"), [("0", 0, 2999, 1000), ("0", 3000, 5999, 1000)]
    )
