import base64
import json
import re
from collections import Counter
from datetime import UTC, datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.brute_force.documents import parse_json_object
from tests.odd_tables import TOPICS, wallet
from tests.support import Record, group_by_key, to_epoch_micros

ZERO_ADDRESS = wallet("00")
CONTRACT_NAMES = {wallet("a1"): "ship", wallet("a2"): "hull"}
INTERNAL_ADDRESSES = {
    "ship": [*map(wallet, ["b0", "b1", "b2", "b3", "b4"])],
    "hull": [*map(wallet, ["b0", "b5", "b6", "a2"])],
}

# Each entry is (event name, indexed arguments in the topics, non-indexed arguments in the data).
# ABI type prefixes: @ address, ? bool, $ string, % bytes, * dynamic array, 5 fixed array of five words.
EVENTS = [
    ("Transfer", "@from @to", "value"),
    ("Transfer", "@from @to tokenId", ""),
    ("Approval", "@owner @spender", "value"),
    ("Approval", "@owner @approved tokenId", ""),
    ("ApprovalForAll", "@owner @operator", "?approved"),
    ("TransferSingle", "@operator @from @to", "id value"),
    ("TransferBatch", "@operator @from @to", "*ids *values"),
    ("Create", "", "tokenId pic_id $class $name"),
    ("Upgrade", "", "tokenId level"),
    ("Buy", "", "@buyer 5amounts"),
    ("DetectNFT", "", "@contractAddress @detecter *tokenIds ?isContinue blockStamp"),
    ("ClaimToken", "", "@claimer amount nonce"),
]


def _decode_arguments(specs: list[str], data: bytes) -> dict:
    def read_bytes(start: int, size: int) -> bytes:
        if start + size > len(data):
            raise ValueError("outside the data")
        return data[start : start + size]

    def read_words(start: int, count: int) -> list[int]:
        content = read_bytes(start, 32 * count)
        return [
            int.from_bytes(content[offset : offset + 32])
            for offset in range(0, len(content), 32)
        ]

    arguments, offset = {}, 0
    for spec in specs:
        [value] = read_words(offset, 1)
        if spec[0] == "@":
            value = f"0x{value % 2**160:040x}"
        elif spec[0] == "?":
            value = "true" if value else "false"
        elif spec[0] == "$":
            value = read_bytes(value + 32, *read_words(value, 1)).decode()
        elif spec[0] == "%":
            value = "0x" + read_bytes(value + 32, *read_words(value, 1)).hex()
        elif spec[0] == "*":
            value = read_words(value + 32, *read_words(value, 1))
        elif spec[0] == "5":
            value = read_words(offset, 5)
        arguments[spec.lstrip("@?$%*5")] = value
        offset += 160 if spec[0] == "5" else 32
    return arguments


def decoded_logs(tables, events=EVENTS):
    for log in {
        (log.transaction_hash, log.log_index): log for log in tables.chain_logs
    }.values():
        topics = [(topic or "").lower() for topic in log.topics]
        if not all(re.fullmatch("0x[0-9a-f]{64}", topic) for topic in topics):
            continue
        if not re.fullmatch("0x([0-9a-f]{2})*", log.log_data.lower()):
            continue
        for name, indexed, non_indexed in events:
            if len(topics) == 1 + len(indexed.split()) and topics[0] == TOPICS[name]:
                try:
                    args = _decode_arguments(
                        indexed.split(),
                        bytes.fromhex("".join(topic[2:] for topic in topics[1:])),
                    )
                    args |= _decode_arguments(
                        non_indexed.split(), bytes.fromhex(log.log_data[2:])
                    )
                except ValueError:
                    continue
                yield Record(
                    log,
                    address=log.address.lower(),
                    event=name,
                    args=args,
                    sender=args.get("from"),
                    to=args.get("to"),
                )


def _get_transfer_logs(tables, *arg_names: str) -> list[Record]:
    return [
        log
        for log in decoded_logs(tables)
        if log.event == "Transfer" and log.args.keys() & set(arg_names)
    ]


def _chain_order_key(row) -> tuple:
    return row.block_number, row.log_index, row.transaction_hash


def _lower(text: str | None) -> str | None:
    return text and text.lower()


def log_decode(tables):
    for log in decoded_logs(tables):
        arg_values = [
            ",".join(map(str, value)) if isinstance(value, list) else str(value)
            for value in log.args.values()
        ]
        yield log.transaction_hash, log.log_index, log.block_number, log.address, log.event, list(
            log.args
        ), arg_values


def log_abi_decode(tables):
    def to_signed(value: int, bits: int) -> int | None:
        value -= 2**256 * (value >= 2**255)
        return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None

    events = [
        ("Transfer", "@_from @_to _id", ""),
        ("Approval", "@owner @spender", "value"),
        ("ApprovalForAll", "owner @operator", "?approved"),
        ("Create", "", "tokenId pic_id %class $name"),
        ("Buy", "", "@order.buyer 5order.amounts"),
        ("ClaimToken", "", "@claimer amount nonce"),
    ]
    converters = {
        ("Transfer", "_id"): "0x{:064x}".format,
        ("Approval", "value"): lambda value: to_signed(value, 256),
        ("ApprovalForAll", "owner"): "0x{:064x}".format,
        ("Create", "pic_id"): lambda value: to_signed(value, 16),
        ("Buy", "order.amounts"): lambda values: (
            ",".join(map(str, values)) if max(values) < 256 else None
        ),
        ("ClaimToken", "amount"): lambda value: to_signed(value, 72),
    }
    for log in decoded_logs(tables, events):
        values = {
            name: converters.get((log.event, name), str)(value)
            for name, value in log.args.items()
        }
        for position, name in enumerate(values if None not in values.values() else []):
            output_name = "" if name.startswith("_") else name
            yield log.transaction_hash, log.log_index, position, log.event, output_name, str(
                values[name]
            )


def account_holdings(tables):
    transfers = sorted(_get_transfer_logs(tables, "tokenId"), key=_chain_order_key)
    latest = {(log.address, str(log.args["tokenId"])): log for log in transfers}
    rows = [
        (log.to, address, "nft", token, "1", log.block_number)
        for (address, token), log in latest.items()
    ]
    last_blocks = {}
    for *_, block, address, _, sender, receiver, token, _ in sorted(
        multi_token_moves(tables), key=lambda row: row[3]
    ):
        last_blocks[address, sender, token] = last_blocks[address, receiver, token] = (
            block
        )
    for address, account, token, balance in multi_token_balances(tables):
        rows.append(
            (
                account,
                address,
                "multi",
                token,
                balance,
                last_blocks[address, account, token],
            )
        )
    counts = Counter(row[0] for row in rows)
    return [(*row, counts[row[0]]) for row in rows if row[0] != ZERO_ADDRESS]


def contract_standards(tables):
    def infer_standard(log) -> str:
        return (
            "multi_token"
            if log.event != "Transfer"
            else "nft" if "tokenId" in log.args else "coin"
        )

    transfers = (
        log for log in decoded_logs(tables) if log.event.startswith("Transfer")
    )
    for key, logs in group_by_key(
        transfers, lambda log: (log.address, infer_standard(log))
    ).items():
        yield *key, min(log.block_number for log in logs), max(
            log.block_number for log in logs
        )


def _to_debits_and_credits(logs) -> list[Record]:
    return [
        Record(log, account=account, sign=sign)
        for log in logs
        for account, sign in [(log.to, 1), (log.sender, -1)]
    ]


def coin_accounts(tables):
    """Yield (contract, account, balance, inbound transfer count, outbound transfer count, last block)."""
    for key, entries in group_by_key(
        _to_debits_and_credits(_get_transfer_logs(tables, "value")),
        lambda entry: (entry.address, entry.account),
    ).items():
        sign_counts = Counter(entry.sign for entry in entries)
        balance = sum(entry.sign * entry.args["value"] for entry in entries)
        yield *key, str(balance), sign_counts[1], sign_counts[-1], max(
            entry.block_number for entry in entries
        )


def fungible_balances(tables):
    return [row[:-1] for row in coin_accounts(tables)]


def ingested_transfers(tables):
    for log in _get_transfer_logs(tables, "tokenId"):
        log_fields = (
            log.transaction_hash,
            log.log_index,
            log.block_number,
            log.transaction_index,
        )
        yield *log_fields, log.address, log.sender, log.to, str(log.args["tokenId"])


def multi_token_moves(tables):
    for log in decoded_logs(tables):
        if log.event in ("TransferSingle", "TransferBatch"):
            ids, values = (
                log.args.get(f"{name}s", [log.args.get(name)])
                for name in ("id", "value")
            )
            addresses = log.address, log.args["operator"], log.sender, log.to
            for index, pair in enumerate(
                zip(ids, values) if len(ids) == len(values) else []
            ):
                yield log.transaction_hash, log.log_index, index, log.block_number, *addresses, *map(
                    str, pair
                )


def multi_token_balances(tables):
    totals = Counter()
    for *_, address, _, sender, receiver, token, amount in multi_token_moves(tables):
        totals[address, receiver, token] += int(amount)
        totals[address, sender, token] -= int(amount)
    return [
        (*key, str(total))
        for key, total in totals.items()
        if total > 0 and key[1] != ZERO_ADDRESS
    ]


def multi_token_holder_counts(tables):
    holders = {
        (row[0], token, row[1])
        for row in multi_token_balances(tables)
        for token in (row[2], None)
    }
    return [
        (*key, count)
        for key, count in Counter(holder[:2] for holder in holders).items()
    ]


def token_supply_holders(tables):
    for address, logs in group_by_key(
        _get_transfer_logs(tables, "tokenId"), lambda log: log.address
    ).items():
        histories = group_by_key(logs, lambda log: log.args["tokenId"]).values()
        holders = [max(transfers, key=_chain_order_key).to for transfers in histories]
        minted = sum(
            any(transfer.sender == ZERO_ADDRESS for transfer in transfers)
            for transfers in histories
        )
        burnt = holders.count(ZERO_ADDRESS)
        yield address, len(histories), minted, burnt, len(histories) - burnt, len(
            set(holders) - {ZERO_ADDRESS}
        )


def address_transactions(tables):
    start_time = datetime(2024, 4, 25, tzinfo=UTC)
    end_time = datetime(2024, 5, 15, tzinfo=UTC)
    logs = [
        log
        for log in _get_transfer_logs(tables, "value", "tokenId")
        if log.block_time and start_time <= log.block_time < end_time
    ]
    for key, entries in group_by_key(
        _to_debits_and_credits(logs),
        lambda entry: (entry.account, entry.transaction_hash),
    ).items():
        if key[0] != ZERO_ADDRESS:
            sign_counts = Counter(entry.sign for entry in entries)
            first_seen = min(entry.block_number for entry in entries), to_epoch_micros(
                min(entry.block_time for entry in entries)
            )
            yield *key, *first_seen, sign_counts[-1], sign_counts[1], len(
                {entry.address for entry in entries}
            )


def _decode_data_uri(uri, media_type: str) -> bytes:
    header, _, content = uri.partition(",") if isinstance(uri, str) else ("", "", "")
    if header != f"data:{media_type};base64":
        raise ValueError("another kind of URI")
    return base64.b64decode(content, validate=True)


def _metadata(uri: str | None) -> tuple:
    def get_text_content(node) -> str:
        is_text = node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
        return node.data if is_text else "".join(map(get_text_content, node.childNodes))

    try:
        metadata = parse_json_object(_decode_data_uri(uri, "application/json").decode())
    except ValueError:
        metadata = None
    if metadata is None:
        return False, None, None, None
    try:
        image = minidom.parseString(
            _decode_data_uri(metadata.get("image"), "image/svg+xml")
        )
        svg_texts = [
            get_text_content(node) for node in image.getElementsByTagName("text")
        ]
    except (ValueError, ExpatError):
        svg_texts = None
    string_fields = {
        key: value for key, value in metadata.items() if isinstance(value, str)
    }
    return True, string_fields.get("name"), string_fields.get("description"), svg_texts


def token_metadata_decode(tables):
    return [
        (report.report_id, *_metadata(report.token_uri))
        for report in tables.token_reports
    ]


def _get_latest_by_token(rows, order) -> dict:
    return {
        (row.contract, row.token_id): row
        for row in sorted(rows, key=order)
        if row.token_id is not None
    }


def _get_latest_reports(tables) -> dict:
    return _get_latest_by_token(
        tables.token_reports, lambda report: (report.fetched_at, report.report_id)
    )


def token_name_search(tables):
    for token, report in _get_latest_reports(tables).items():
        name = (parse_json_object(report.payload) or {}).get("name")
        if isinstance(name, str):
            yield from (
                (term, *token, name)
                for term in ("amber", "drift", "élan", "星海")
                if term in name.lower()
            )


def _resolve_owner(contract: str, holder: str | None, sender: str | None) -> str | None:
    internal = INTERNAL_ADDRESSES.get(contract, [])
    is_in_custody = _lower(holder) in internal and _lower(sender) not in [
        *internal,
        ZERO_ADDRESS,
        None,
    ]
    return _lower(sender if is_in_custody else holder)


def _extract_traits(report) -> tuple:
    _, name, description, svg_texts = _metadata(report and report.token_uri)
    return (
        (name, description, None)
        if report and report.contract == "ship"
        else (None, None, (svg_texts or [None])[0])
    )


def holder_inventory_pages(tables):
    latest_transfers = _get_latest_by_token(
        tables.token_transfers, _chain_order_key
    ).values()
    for holder, transfers in group_by_key(
        latest_transfers,
        lambda t: (
            t.contract,
            _resolve_owner(t.contract, t.to_address, t.from_address),
        ),
    ).items():
        ids = (
            []
            if holder[1] in (None, ZERO_ADDRESS)
            else sorted(transfer.token_id for transfer in transfers)
        )
        yield from (
            (*holder, offset // 100 + 1, 100, len(ids), ids[offset : offset + 100])
            for offset in range(0, len(ids), 100)
        )


def _sync_transfers(tables, is_scanned=lambda block: block > 4_200_000) -> list[Record]:
    transfers = [Record(row, is_new=False) for row in tables.token_transfers]
    existing_keys = {
        (row.contract, row.transaction_hash, row.log_index) for row in transfers
    }
    for log in _get_transfer_logs(tables, "tokenId"):
        contract = CONTRACT_NAMES.get(log.address)
        token = log.args["tokenId"]
        is_eligible = contract and is_scanned(log.block_number) and token < 2**63
        if (
            is_eligible
            and (contract, log.transaction_hash, log.log_index) not in existing_keys
        ):
            addresses = {"from_address": log.sender, "to_address": log.to}
            transfers.append(
                Record(
                    log,
                    **addresses,
                    contract=contract,
                    event_name="Transfer",
                    token_id=token,
                    is_new=True,
                )
            )
    return transfers


def transfer_sync(tables):
    for row in _sync_transfers(tables):
        log_fields = (
            row.transaction_hash,
            row.log_index,
            row.event_name,
            row.transaction_index,
            row.block_number,
        )
        yield row.contract, *log_fields, _lower(row.from_address), _lower(
            row.to_address
        ), row.token_id, row.is_new


def _refresh_tokens(tables, transfers):
    registry = _get_latest_by_token(tables.token_registry, lambda row: row.registry_id)
    latest_transfers = _get_latest_by_token(
        transfers, lambda row: (*_chain_order_key(row), row.get("transfer_id", 0))
    )
    reports = _get_latest_reports(tables)
    for token in registry | latest_transfers:
        row, transfer = registry.get(token), latest_transfers.get(token)
        owner = (
            _resolve_owner(token[0], transfer.to_address, transfer.from_address)
            if transfer
            else _lower(row.owner_address)
        )
        traits = (
            (row.ship_class, row.ship_name, row.hull_type)
            if row
            else _extract_traits(reports.get(token))
        )
        yield (
            *token,
            owner,
            *traits,
        ), row and row.status, transfer and transfer.block_number, row is None


def token_refresh(tables):
    return [
        (*token, status, is_new)
        for token, status, _, is_new in _refresh_tokens(tables, tables.token_transfers)
    ]


def token_ledger_run(tables):
    return [
        (*token, block, is_new)
        for token, _, block, is_new in _refresh_tokens(tables, _sync_transfers(tables))
    ]


def token_ledger_backfill(tables, first: int = 0, last: int = 4_250_000):
    previous_owners = {
        token[:2]: token[2]
        for token, *_ in _refresh_tokens(tables, tables.token_transfers)
    }
    transfers = _sync_transfers(tables, lambda block: first <= block <= last)
    backfill_counts = Counter(
        (row.contract, row.token_id) for row in transfers if row.is_new
    )
    for token, *_ in _refresh_tokens(tables, transfers):
        yield *token[:3], previous_owners.get(token[:2]), token[
            :2
        ] not in previous_owners, backfill_counts[token[:2]]


def token_remote_refresh(tables):
    registry = _get_latest_by_token(tables.token_registry, lambda row: row.registry_id)
    reports = _get_latest_reports(tables)
    registry_counts, report_counts = (
        Counter(contract for contract, _ in tokens) for tokens in (registry, reports)
    )
    for token in registry | reports:
        row, report = registry.get(token), reports.get(token)
        is_complete = registry_counts[token[0]] == report_counts[token[0]]
        if is_complete and not row:
            continue
        previous_owner = row and _lower(row.owner_address)
        remote_owner = report and _resolve_owner(
            token[0], report.owner_of, report.last_sender
        )
        owner = remote_owner if report or is_complete else previous_owner
        traits = (
            (row.ship_class, row.ship_name, row.hull_type)
            if row
            else (None, None, None)
        )
        if not is_complete:
            traits = [
                old if new is None else new
                for old, new in zip(traits, _extract_traits(report))
            ]
        yield *token, owner, *traits, previous_owner, owner != previous_owner


def ship_json_records(tables):
    for ship in (row for row in tables.token_registry if row.contract == "ship"):
        data = {
            "token_id": ship.token_id,
            "name": ship.ship_name,
            "address": ship.owner_address,
        }
        data["total_reward"] = (
            None if ship.total_reward is None else float(ship.total_reward)
        )
        record = {"code": 0, "data": data, "message": "success"}
        yield ship.token_id, json.dumps(
            record, ensure_ascii=False, separators=(",", ":")
        )
