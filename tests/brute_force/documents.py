import json
import re
from dataclasses import dataclass
from datetime import UTC, datetime
from decimal import Decimal

from tests.support import group_by_key

# JSON keys with integer values, keys with address values, and keys read by downstream jobs.
INTEGER_KEYS = """
    block_number number log_index transaction_index gas gas_price gas_limit gas_used receipt_cumulative_gas_used
    receipt_gas_used receipt_status difficulty total_difficulty transaction_count base_fee_per_gas balance token_id
    amount block_number_minted id decimals tokenId earning
""".split()
ADDRESS_KEYS = "token_address owner_of from_address to_address address sender".split()
READ_KEYS = "token_address token_id amount block_number name created_at updated_at last_transfer".split()


@dataclass
class RawNumber:
    """A JSON number preserved as its source text."""

    text: str


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(
            text, parse_int=RawNumber, parse_float=RawNumber, parse_constant=int
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def canonical(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{canonical(key)}:{canonical(value[key])}" for key in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    return (
        value.text
        if isinstance(value, RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _at(value, *path):
    for segment in path:
        exists = (
            isinstance(value, list) and value
            if segment == 0
            else isinstance(value, dict) and segment in value
        )
        value = value[segment] if exists else None
    return value


def merged(earlier, later):
    if isinstance(earlier, dict) and isinstance(later, dict):
        return earlier | {key: merged(earlier.get(key), later[key]) for key in later}
    return later


def payload_deep_merge(tables):
    reports = sorted(
        tables.token_reports, key=lambda report: (report.fetched_at, report.report_id)
    )
    reports = [
        report for report in reports if parse_json_object(report.payload) is not None
    ]
    for token, history in group_by_key(
        reports, lambda report: (report.contract, report.token_id)
    ).items():
        result = {}
        for report in history:
            result = merged(result, parse_json_object(report.payload))
        yield *token, len(history), canonical(result)


def payload_lenient_extract(tables):
    def scalar_to_string(value) -> str:
        return (
            value
            if isinstance(value, str)
            else canonical(value) if isinstance(value, (RawNumber, bool)) else ""
        )

    paths = [
        ["name"],
        ["last_transfer", "from_address"],
        ["stats", "hp", "now"],
        ["history", 0, "earning"],
    ]
    for report in tables.token_reports:
        payload = parse_json_object(report.payload)
        tags = _at(payload, "tags") if isinstance(_at(payload, "tags"), list) else []
        scalars = [scalar_to_string(_at(payload, *path)) for path in paths]
        yield report.report_id, *scalars, [
            tag for tag in tags if tag and isinstance(tag, str)
        ]


def payload_unread_keys(tables):
    for report in tables.token_reports:
        if unread_keys := sorted(
            set(parse_json_object(report.payload) or {}) - set(READ_KEYS)
        ):
            yield report.report_id, unread_keys, len(unread_keys)


def attrs_typed_filter(tables):
    def parse_int32(value) -> int | None:
        text = value.text if isinstance(value, RawNumber) else value
        is_integer = isinstance(text, str) and re.fullmatch("-?(0|[1-9][0-9]*)", text)
        return int(text) if is_integer and -(2**31) <= int(text) < 2**31 else None

    for row in tables.token_registry:
        if "max" in (attrs := parse_json_object(row.attrs) or {}):
            rate, desc = attrs.get("rate"), attrs.get("desc")
            is_deleted = {"true": True, "false": False}.get(
                canonical(attrs.get("is_deleted")).strip('"')
            )
            yield (
                row.registry_id,
                parse_int32(attrs["max"]),
                parse_int32(_at(attrs, "min", 0, "aa")),
                float(rate.text) if isinstance(rate, RawNumber) else None,
                desc if isinstance(desc, str) else None,
                is_deleted,
                parse_int32(attrs["max"]) == 4 and is_deleted is False,
            )


def attrs_edit(tables):
    for row in tables.token_registry:
        if (attrs := parse_json_object(row.attrs)) is None:
            yield row.registry_id, row.attrs
            continue
        attrs["ccc"] = 50
        if isinstance(attrs.get("min"), list):
            attrs["min"] = [*attrs["min"][:1], 50, *attrs["min"][2:]][1:]
        elif isinstance(attrs.get("min"), dict):
            attrs["min"] = {
                key: value for key, value in attrs["min"].items() if key != "0"
            } | {"1": 50}
        yield row.registry_id, canonical(attrs)


def api_record_normalise(tables):
    def normalise_value(key: str, value) -> object:
        if key in ADDRESS_KEYS:
            return re.fullmatch("0x[0-9a-fA-F]{40}", value)[0].lower()
        if isinstance(value, RawNumber):
            return int(Decimal(value.text))
        if "timestamp" in key or key == "created_at":
            parsed = datetime.fromisoformat(value)
            return int(
                (parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)).timestamp()
            )
        if key == "updated_at":
            return int(float(value + ""))
        return int(value, 16 if key == "nonce" and value[:2] == "0x" else 10)

    def visit(fields: dict, pointer: str):
        for key, value in fields.items():
            path = pointer + "/" + key.replace("~", "~0").replace("/", "~1")
            is_known_key = "timestamp" in key or key in {
                "created_at",
                "updated_at",
                "nonce",
                *INTEGER_KEYS,
                *ADDRESS_KEYS,
            }
            if isinstance(value, dict):
                yield from visit(value, path)
            elif isinstance(value, list):
                for index, item in enumerate(value):
                    yield from visit(
                        item if isinstance(item, dict) else {}, f"{path}/{index}"
                    )
            elif is_known_key and (
                Decimal(value.text) if isinstance(value, RawNumber) else value
            ):
                try:
                    yield path, str(normalise_value(key, value))
                except (TypeError, ValueError):
                    yield path, None

    for report in tables.token_reports:
        yield from (
            (report.report_id, *field)
            for field in visit(parse_json_object(report.payload) or {}, "")
        )
