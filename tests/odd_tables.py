"""Small edge-case tables. All data is synthetic, including the malformed text and bytes."""

import base64
import json
import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import product

from tallymill.sources.catalog import COMPANY_FIELDS, MEASURES

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
HEADER = ",".join(COMPANY_FIELDS).upper()
LONG_MAX = 2**63 - 1
UINT256_MAX = 2**256 - 1

# Event signature hash (topic 0) for each event type.
TOPICS = {
    "Transfer": "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef",
    "Approval": "0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925",
    "ApprovalForAll": "0x17307eab39ab6107e8899845ad3d59bd9653f200f220920489ca2b5937696c31",
    "TransferSingle": "0xc3d58168c5ae7397731d063d5bbf3d657854427343f4c083240f7aacaa2d0f62",
    "TransferBatch": "0x4a39dc06d4c0dbc64b70af90fd698a233a518aa5d07e595d983b8c0526c8f7fb",
    "Create": "0x73e21d5bcbb9a79412d8a5165d6d315c6432370226706602303ef656dd638e8b",
    "Upgrade": "0xeb0ebb51128928d7b1a6419c52128a9319bfcb55f0adafea75afbf75f9f2f3e9",
    "Buy": "0xb2995284228932d87877d0ba825306b8e81fae1d43da416d61bee89ec954c117",
    "DetectNFT": "0x5891b8624d2540985033b88272aac2dc5ecefef8e153a18e89d0077764fe12e8",
    "ClaimToken": "0x7f4752786b0cfdd93a4b6e1f0e393299418bbc5c583bc16bc0edd3f3ae193e0e",
}


def wallet(byte: str) -> str:
    return "0x" + byte * 20


def company(number: int) -> str:
    return f"{number:a>32}"


def csv_line(id1="x", id2="", t1="2022", ind="A", pro="1", **measures) -> str:
    return ",".join(
        [id1, id2, t1, ind, pro, *(measures.get(name, "1") for name in MEASURES)]
    )


def words(*values: int | str) -> str:
    return "".join(
        f"{int(value, 16) if isinstance(value, str) else value:064x}"
        for value in values
    )


def with_ids(column: str, rows) -> list[dict]:
    """Add non-consecutive IDs to the rows, starting from a negative value."""
    return [{column: 3 * index - 10, **row} for index, row in enumerate(rows)]


def mixed(seed: int, count: int, **choices) -> list[dict]:
    """Generate rows of random value combinations, using each value at least once if there are enough rows."""
    rng = random.Random(seed)
    columns = {
        name: rng.sample((list(values) * count)[:count], count)
        for name, values in choices.items()
    }
    return [dict(zip(columns, row)) for row in zip(*columns.values())]


def _entity_years() -> list[dict]:
    ids = [
        *map(company, range(14)),
        company(1).upper(),
        "é" * 32,
        "short",
        "",
        None,
        "b" + company(2)[1:],
    ]
    rng = random.Random(1)
    linked_ids = [*filter(None, ids), company(99), "", f" {company(3)}"]
    id_lists = [
        "&&&".join(rng.choices(linked_ids, k=rng.randrange(1, 4))) for _ in range(8)
    ]
    numbers = [
        None,
        math.nan,
        0.0,
        -0.0,
        0.5,
        1.5,
        2.5,
        -0.4,
        7.0,
        7.0,
        7.0,
        1024.25,
        -3.0,
    ]
    numbers_with_inf = [*numbers, math.inf, -math.inf]
    amounts = [
        2.675,
        -0.5,
        0.005,
        -0.004,
        3.0,
        3.5,
        100.0,
        1e15,
        999999999999999.9,
        1e-20,
        5e-324,
        0.1,
        5.0,
    ]
    rows = mixed(
        2,
        150,
        source_file=["a.csv", "a.csv", "B.csv", "é.csv", ""],
        id1=ids,
        id2=[
            *id_lists,
            None,
            None,
            "",
            "&&&",
            f"{company(4)}&&&{company(4)}",
            f"{company(5)}&&&&{company(6)}",
        ],
        t1=[2019, 2020, 2020, 2020, 2021, 2022],
        ind=[
            "F51",
            "F51",
            "f51",
            " F51",
            "",
            None,
            'a,"b"',
            "two\nlines",
            'x\n\n"y"\nz',
            "cr\rhere",
            "#",
            "\\",
        ],
        pro=[127, -127, 0],
        f11=numbers_with_inf,
        d11=numbers_with_inf,
        r11=range(150),
        f14=numbers,
        m11=numbers,
        s21=numbers,
        s22=numbers_with_inf,
        f12=[3.4028234663852886e38, -1e30, 2.0**63, 1e10],
        f13=[0.0, -0.0, None],
        c11=[math.nan, None],
        c12=[1.0, -2.0],
        d22a=[
            *amounts,
            None,
            math.nan,
            math.inf,
            1.7976931348623157e308,
            123456789.12345679,
        ],
        d22b=[*amounts, None, -1e300, 1e14, 1 / 3],
    )
    isolated_rows = [
        {
            "source_file": "lone.csv",
            "id1": prefix + "z" * 20,
            "t1": 1999,
            "pro": 1,
            "f11": 1.0,
        }
        for prefix in "pq"
    ]
    chained_rows = [
        {
            "source_file": "chain.csv",
            "id1": company(number),
            "id2": company(number + 1),
            "t1": 2018,
            "pro": 1,
        }
        for number in range(200, 240)
    ]
    return with_ids("row_id", rows + isolated_rows + chained_rows)


def _entity_csv_lines() -> list[dict]:
    valid_lines = [
        csv_line(
            company(n), f"{company(n + 1)}&&&{company(2)}", s21=str(n), f11=str(n % 3)
        )
        for n in range(9)
    ]
    edge_case_lines = [
        "",
        " ",
        HEADER,
        csv_line() + ",",
        csv_line()[:-2],
        csv_line(
            id1=f'"{company(1)}"', ind='"a,""b"""', t1='"2023"', f11='"NA"', f12='""'
        ),
        csv_line(
            id1="NULL",
            id2='"NaN"',
            ind=" NA",
            f11="NaN",
            f12="NULL",
            f13="",
            f14="-.5E+2",
            d22a="0.1",
        ),
        csv_line(id1="#1", id2="back\\slash", ind='say "hi"'),
        csv_line(id1=" padded ", ind='""""'),
        csv_line(ind='"open'),
        *(csv_line(t1=year) for year in ("", "NA", "2020.0", "40000", " 2020", "-5")),
        *(csv_line(pro=region) for region in ("", "2147483648", "2147483647")),
        *(
            csv_line(f11=value)
            for value in ("1f", "inf", "Infinity", "0x10", "1e", "1.", "1 ", "nan")
        ),
    ]
    files = {
        "even/b.csv": [HEADER, *valid_lines, *edge_case_lines, valid_lines[0]],
        "even/B +%é.csv": ['"ID1",rest', csv_line(company(3), t1="2019")],
        "mixed/headed.csv": [HEADER, *valid_lines[:3]],
        "mixed/late header.csv": ["", HEADER, valid_lines[4]],
        "loose.csv": valid_lines[5:],
        "hollow/only.csv": [HEADER],
    }
    return with_ids(
        "line_id",
        (
            {"file_name": name, "line_text": text}
            for name in files
            for text in files[name]
        ),
    )


def _entity_exits() -> list[dict]:
    dates = [
        "2022-01-01",
        "2021",
        "2023-1",
        None,
        "",
        "2020/06/03",
        "0999-01-01",
        "1234567890-1",
        " 2030",
    ]
    exits = [(company(number), date) for number, date in enumerate(dates)]
    exits += [
        (None, "2000"),
        (company(2), "2050-01-01"),
        (company(2), "2050-01-01"),
        (" padded ", "1,5"),
    ]
    return [
        {"id1": id1, "exit_date": date, "list_name": "cancel"} for id1, date in exits
    ]


def _chain_logs() -> list[dict]:
    alice = wallet("c1")
    bob = wallet("d2")
    zero = wallet("00")
    market = wallet("b0")

    def make_log(event: str, topics=(), data="", address=wallet("Ee")) -> dict:
        return {
            "address": address,
            "topics": [TOPICS[event], *(f"0x{words(t)}" for t in topics)],
            "log_data": "0x" + data,
        }

    def make_batch_log(ids, values, sender=alice) -> dict:
        data = words(64, 96 + 32 * len(ids), len(ids), *ids, len(values), *values)
        return make_log("TransferBatch", [alice, sender, bob], data)

    amounts = [
        0,
        1,
        2**52,
        2**63,
        2**64 - 1,
        2**64,
        2**104 - 1,
        2**104,
        10**38,
        10**70,
        UINT256_MAX,
        UINT256_MAX,
    ]
    erc20_log = make_log("Transfer", [alice, bob], words(5))
    logs = [
        *(make_log("Transfer", [alice, bob], words(amount)) for amount in amounts),
        *(
            make_log("Transfer", pair, words(2**200 + 7), wallet("e1"))
            for pair in ([alice, bob], [bob, alice], [alice, alice])
        ),
        make_log("Transfer", [alice, bob], words(2**156), wallet("e2")),
        make_log("Transfer", [bob, alice], words(1), wallet("e2")),
        make_log("Transfer", [UINT256_MAX, zero], words(3) + "ff"),
        *(
            {**erc20_log, "log_data": data}
            for data in (
                "",
                "0x",
                words(5),
                "0x" + "g" * 64,
                "0x" + "0" * 65,
                "0x" + "0" * 62,
            )
        ),
        {**erc20_log, "log_data": erc20_log["log_data"] + "\n\n"},
        *(
            {**erc20_log, "topics": topics}
            for topics in (
                [],
                [None],
                erc20_log["topics"][:2],
                [*erc20_log["topics"][:2], None],
            )
        ),
        {**erc20_log, "topics": [*erc20_log["topics"][:2], "0x12"]},
        {
            **erc20_log,
            "topics": ["0x" + topic[2:].upper() for topic in erc20_log["topics"]],
            "log_data": "0x" + "AB" * 32,
        },
        *(
            make_log("Transfer", [*pair, token], address=wallet(contract))
            for contract in ("A1", "a2", "ee")
            for token in (1, 77, LONG_MAX, 2**63, UINT256_MAX)
            for pair in ([zero, alice], [alice, market], [bob, zero])
        ),
        make_log("Approval", [alice, bob], words(UINT256_MAX)),
        make_log("Approval", [alice, bob, 4]),
        *(
            make_log("ApprovalForAll", [alice, bob], words(flag))
            for flag in (0, 1, 2**255)
        ),
        make_log("TransferSingle", [alice, zero, alice], words(UINT256_MAX, 2**130)),
        make_log("TransferSingle", [alice, alice, bob], words(7)),
        make_batch_log([UINT256_MAX, 7, 7], [1, 0, 2**129]),
        make_batch_log([7], [9], sender=bob),
        make_batch_log([], []),
        make_batch_log([1, 2], [3]),
        *(
            make_log("TransferBatch", [alice, alice, bob], words(offset, 64, count, 1))
            for offset, count in product(
                [64, 2**31, UINT256_MAX], [1, 2, 2**32 - 1, 2**200]
            )
        ),
        make_log(
            "TransferBatch", [alice, alice, bob], words(65, 65) + "00" + words(1, 6)
        ),
        *(
            make_log("Create", [], words(1, 2, 128, 160, 0, len(text)) + text.hex())
            for text in (" 星,海 ".encode(), b"\xff", b"\xed\xa0\x80", b"\0")
        ),
        make_log("Create", [], words(1, 2, 128, 128, 33, 0)),
        make_log("Upgrade", [], words(1, 2)),
        make_log("Upgrade", [1], words(1, 2)),
        *(make_log("Buy", [], words(alice, *range(count))) for count in (4, 5, 6)),
        *(
            make_log("DetectNFT", [], words(alice, bob, 160, 1, 9, len(ids), *ids))
            for ids in ([], [3], [3, UINT256_MAX])
        ),
        make_log("ClaimToken", [], words(alice, 10**30, 0)),
    ]
    boundary_times = [
        datetime(2024, 4, 25, tzinfo=UTC),
        datetime(2024, 5, 15, tzinfo=UTC),
    ]
    tx_metadata = mixed(
        3,
        len(logs),
        transaction_hash=["0x1", "0x2", "0xA", "0xa", "0x3"],
        block_number=[
            4_199_993,
            4_200_000,
            4_200_001,
            4_200_003,
            4_201_993,
            4_300_000,
            4_899_999,
            4_900_000,
        ],
        block_time=[
            None,
            *boundary_times,
            NOON,
            NOON,
            NOON + timedelta(microseconds=1),
            NOON + timedelta(days=3),
        ],
        transaction_index=[0, 1, 2],
    )
    rows = with_ids(
        "log_index", (log | metadata for log, metadata in zip(logs, tx_metadata))
    )
    return rows + rows[::3] + rows[:1] * 30


_WALLETS = [None, *map(wallet, ["00", "c1", "C1", "d2", "b0", "B1", "b5", "a2"])]
_CONTRACTS = ["ship", "ship", "hull", "Ship"]


def _token_transfers() -> list[dict]:
    rows = mixed(
        4,
        120,
        contract=_CONTRACTS,
        transaction_hash=[f"0xf{number}" for number in range(120)],
        log_index=[0, 1],
        event_name=["Transfer"],
        transaction_index=[0],
        block_number=[10, 10, 11, 4_400_000],
        from_address=_WALLETS,
        to_address=_WALLETS,
        token_id=range(10, 40),
    )
    null_token_rows = [
        {
            **rows[0],
            "contract": "hull",
            "token_id": None,
            "log_index": n + 5,
            "to_address": recipient,
        }
        for n, recipient in enumerate(_WALLETS)
    ]
    known_logs = [log for log in _chain_logs() if log["address"] == wallet("A1")][:4]
    overlapping_rows = [
        {
            **rows[1],
            "contract": "ship",
            "transaction_hash": log["transaction_hash"],
            "log_index": log["log_index"],
        }
        for log in known_logs
    ]
    return with_ids("transfer_id", rows + null_token_rows + overlapping_rows)


INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "3",
    '"text"',
    '[{"max":4,"name":"amber"}]',
    '{"name":"amber"',
    '{"name":"amber","max":4} x',
]
INVALID_JSON_OBJECTS += [
    "{'name':'amber'}",
    '{"name":"amber","max":NaN}',
    '{"name":"amber","max":04}',
    '{"name":"amber"},{}',
]


def _token_registry() -> list[dict]:
    attrs = [
        *INVALID_JSON_OBJECTS,
        "{}",
        ' { "max" : 4 , "is_deleted" : "false", "min" : [ ] } ',
        '{"max":1,"max":"4","is_deleted":false,"min":[{"aa":1,"aa":"-2"},3],"rate":1.50,"z":{"b":1E+2,"a":null}}',
        '{"max":null,"min":{"0":1,"1":2,"aa":3},"rate":"1","desc":5,"is_deleted":"False"}',
        '{"max":4.0,"min":["{\\"aa\\":1}"],"rate":1e400,"desc":"l\\u00ednea\\n\\u001f\\/\\ud83d\\ude00"}',
        '{"max":2147483648,"min":[[1],2,3],"ccc":{"x":[]},"is_deleted":0,"é":-0}',
        '{"m\\u0061x":" 4","min":"text","is_deleted":true}',
        '{"Max":4,"min":null}',
    ]
    names = [
        None,
        "",
        "Amber Drift",
        " amber-DRIFT ",
        "Amber Drifter",
        "Élan",
        "elan",
        "Heron 7",
        "kite 12\n",
        "heron",
        'a"\\\t星😀',
    ]
    rewards = [
        None,
        *map(
            Decimal,
            [
                "0",
                "50",
                "100",
                "100.0001",
                "0.0005",
                "-3.1",
                "99999999999999.9999",
                "12345678.9",
                "1234567890123.4567",
            ],
        ),
    ]
    tokens = [
        (contract, token) for contract in ("ship", "hull") for token in range(22)
    ] + [
        ("even", 1),
        ("even", 2),
    ]
    rows = mixed(
        5,
        len(tokens),
        owner_address=_WALLETS,
        ship_class=[None, "Daemon"],
        ship_name=names,
        hull_type=[None, "Plated"],
        status=[None, "idle", "Idle", "staked", "listed", "detecting", "retired"],
        total_reward=rewards,
        books=[None, [], [None], [2, None, 1], [1, 1], [29, None]],
        attrs=attrs,
    )
    return with_ids(
        "registry_id",
        ({"contract": c, "token_id": t, **row} for (c, t), row in zip(tokens, rows)),
    )


def _token_reports() -> list[dict]:
    def make_data_uri(content: bytes, mime_type="application/json") -> str:
        return f"data:{mime_type};base64,{base64.b64encode(content).decode()}"

    def make_uri_with_image(svg: str, mime_type="image/svg+xml") -> str:
        return make_data_uri(
            json.dumps(
                {
                    "name": " Démon ",
                    "description": "",
                    "image": make_data_uri(svg.encode(), mime_type),
                }
            ).encode()
        )

    uris = [
        None,
        "https://meta.example/1",
        make_data_uri(b""),
        make_data_uri(b"[1]"),
        make_data_uri(b'{"name":"\xff"}'),
        make_data_uri(b'{"name":"ab"}')[:-1],
        make_data_uri(b'{"name":"ab"} x'),
        make_data_uri(
            b'{"name":1,"name":"last","description":{"a":1,"a":2},"image":null}'
        ),
        make_uri_with_image(
            '<svg xmlns="http://www.w3.org/2000/svg"><g><text>a &amp; <tspan>b</tspan>&#233;</text></g><text/></svg>'
        ),
        make_uri_with_image(
            "<svg><text><![CDATA[<x>]]></text><!-- note --><textPath>no</textPath></svg>"
        ),
        make_uri_with_image("<svg/>"),
        make_uri_with_image("<svg><text>cut"),
        make_uri_with_image("<svg><text>png</text></svg>", "image/png"),
    ]
    payloads = [
        *INVALID_JSON_OBJECTS,
        "{}",
        '{"name":"AMBER ÉLAN 星海","Name":1,"x":1,"x":null,"tags":["a","",null,1,"a",["b"]]}',
        '{"name":"old","name":"Drift","stats":{"hp":{"now":1.50,"top":1e2}},"history":[{"earning":0}]}',
        '{"name":7,"stats":"hidden","last_transfer":{"from_address":true},"tags":"a","history":{"0":{"earning":1}}}',
        '{"name":{"a":"amber"},"stats":{"hp":null,"luck":{}},"last_transfer":"{\\"from_address\\":1}"}',
        '{"stats":{"hp":{"é":[{"b":1,"a":2}]}},"history":[[{"id":"5"}],{"id":"007","earning":"x"}]}',
        '{"created_at":"2024-04-14T08:27:48.900+08:00","updated_at":"1713517440.5","a/b~_timestamp":"2024-01-02"}',
        '{"created_at":1.9e3,"updated_at":"soon","timestamp":"2024-01-02 03:04:05","Timestamp":"x","nonce":"0x1F"}',
        f'{{"amount":0.0,"gas":false,"id":true,"balance":"{UINT256_MAX}","number":"","nonce":12,"decimals":"0"}}',
        f'{{"sender":"{wallet("Ab")}","address":"0x12","owner_of":5,"token_id":{{"id":2.9}},"nonce":"0xg"}}',
    ]
    rows = mixed(
        6,
        200,
        contract=_CONTRACTS,
        token_id=[*range(15, 45), 77, *[16] * 25],
        fetched_at=[NOON + timedelta(days=days) for days in (-30, -1, 0, 0, 1, 3, 400)],
        owner_of=_WALLETS,
        last_sender=_WALLETS,
        token_uri=uris,
        payload=payloads,
    )
    even_contract_rows = [
        {
            **rows[0],
            "contract": "even",
            "token_id": token,
            "owner_of": wallet("d3"),
            "token_uri": uris[8],
        }
        for token in (2, 3)
    ]
    return with_ids("report_id", rows + even_contract_rows)


def _stakes() -> list[dict]:
    midnight = 1708560000
    times = [
        midnight + seconds
        for seconds in (
            -9 * 86400,
            3 * 3600,
            10 * 3600 + 1,
            17 * 3600,
            17 * 3600,
            19 * 3600,
        )
    ]
    boundary_times = [
        None,
        -LONG_MAX - 1,
        LONG_MAX,
        -62135625601,
        -62135625600,
        253402271999,
        253402272000,
        -1,
        1710009000,
    ]

    def make_stakes(
        seed: int, count: int, chain_ids: list, start_times: list, end_times: list
    ) -> list[dict]:
        return mixed(
            seed,
            count,
            ship_id=[None, 500, *range(20), *[7] * 25],
            round_no=[None, 19, 20, 158, 159, 159, 159, 159, 191, 192],
            chain_id=chain_ids,
            stake_name=[None, "a", "B", "é"],
            class_field=[
                None,
                "Daemon",
                "Dungeon",
                "Destroyer",
                "Delusionist",
                "daemon",
                "",
            ],
            start_time=start_times,
            end_time=end_times,
            total_earning=[
                None,
                Decimal(0),
                Decimal("1.5"),
                Decimal("99999999999999.9999"),
            ],
        )

    typical_rows = make_stakes(
        7, 200, [0, 1], times[1:], [time + 6 * 3600 for time in times]
    )
    return with_ids(
        "stake_id",
        typical_rows
        + make_stakes(
            8, 60, [None, -2], boundary_times + times, boundary_times + times
        ),
    )


def _geo_networks() -> list[dict]:
    valid_cidrs = """
        10.0.0.0/8 10.1.0.0/16 10.1.2.3/16 10.1.2.0/24 10.1.2.3/32 10.1.2.4/31 10.1.3.0/25 240.0.0.0/4
        255.255.255.255/32 128.0.0.0/1 ::/0 fd00::/8 FD00:0:0:1::/64 fd00:0:0:1:8000::/65 fd00::1/128
        fd00::1/127 ::ffff:10.1.2.0/120 ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff/35
    """.split()
    invalid_cidrs = [
        "",
        "10.0.0.0",
        "10.0.0.0/33",
        "fd00::/129",
        "10.0.0.0/8/8",
        "010.0.0.0/8",
        " 10.0.0.0/8",
        "10.0.0.0/8\n",
        'a,"b',
    ]
    ids = [1, 2, 3, 4, 4, 1, 2, None, 99]
    rows = mixed(
        9,
        27,
        geoname_id=ids,
        registered_country_geoname_id=ids,
        is_anonymous_proxy=[True, False],
    )
    return [
        {"network": cidr, "is_satellite_provider": False, **row}
        for cidr, row in zip(valid_cidrs + invalid_cidrs, rows)
    ]


def _geo_locations() -> list[dict]:
    countries = {
        1: ("XA", ' Isle, "North"\nand South '),
        2: ("NA", "星"),
        3: (None, None),
        4: ("XA", ""),
    }
    return [
        {
            "geoname_id": geoname_id,
            "locale_code": "en",
            "country_iso_code": code,
            "country_name": name,
            "is_in_european_union": False,
        }
        for geoname_id, (code, name) in countries.items()
    ]


def _list_lines() -> list[dict]:
    invalid_ip_lines = [
        "# note",
        "10.1.2",
        "10.1.2.256",
        "10.01.2.3",
        "10.1.2.9-5",
        "10.1.2.50/40",
        "10.1.2.3/100",
        "10.1.2.3-07",
    ]
    invalid_ip_lines += [
        "10.1.2.3---9",
        "10.1.2.3\t-9",
        "10.1.2.3-300",
        " 10.2.0.0-10.1.0.0\t",
        "fd00::1",
        "10.1.2.3/",
        "１0.1.2.3",
    ]
    ranges = [
        "10.1.2.1",
        "10.1.2.1-1",
        "10.1.2.254/32",
        "10.1.2.77/30",
        "10.1.2.40/45",
        " 10.1.3.1 -- 10.1.3.254\t",
    ]
    wide_ranges = [
        "10.0.255.250-10.3.0.5",
        "10.1.7.7",
        "10.3.0.6-9",
        "10.3.0.11",
        "10.3.255.255",
        "10.4.0.0/23",
        "9.255.255.3-10.0.0.2",
    ]
    rules = [
        "payload:",
        "  - DOMAIN,www.shop.example",
        "  - DOMAIN-SUFFIX,www.shop.example",
        "  - 'DOMAIN-SUFFIX,shop.example'",
        '- "DOMAIN-Suffix , shop.example " ',
        "  - DOMAIN,myshop.example",
        "  - DOMAIN-SUFFIX,example",
        "  - DOMAIN-SUFFIX,co.example",
        "  - DOMAIN,co.example",
        "  - DOMAIN,a.b.co.example",
        "  - DOMAIN-REGEX,x.b.co.example",
        "  - DOMAIN-SUFFIX,b.co.example",
        "  - DOMAIN-SUFFIX,b.unlisted",
        "  - DOMAIN,a.b.unlisted",
        "  - DOMAIN,WWW.SHOP.EXAMPLE",
        "  - DOMAIN-KEYWORD,mys",
        "  - DOMAIN-KEYWORD,mys",
        "  - DOMAIN-KEYWORD,ys",
        "  - domain,low.shop.example",
        "  - DOMAIN,three.shop.example,DIRECT",
        "  # - DOMAIN,hidden.shop.example",
        "\t- DOMAIN,tabbed.shop.example",
        "  - 'DOMAIN,half.shop.example",
    ]

    def make_group_json(name, members, group_type="Selector") -> str:
        return json.dumps({"name": name, "type": group_type, "all": members})

    nodes = [
        "b relay",
        "港 relay",
        "A edge",
        "b relay",
        "Relay",
        "edge trial",
        "东港 edge",
        "relay expired",
        5,
        None,
        ["edge"],
    ]
    groups = [
        make_group_json("plain", nodes),
        make_group_json("outer", ["x", "plain"]),
        make_group_json("self", ["self"]),
        make_group_json(3, nodes),
        *INVALID_JSON_OBJECTS[1:],
    ]
    groups += [
        make_group_json("direct", [], "Direct"),
        make_group_json("uses direct", ["direct", "edge"]),
        make_group_json("odd", "relay"),
        '{"name":"bare","type":"Selector"}',
    ]
    files = {
        ("ip", "a.txt"): ["", " \t", *invalid_ip_lines, *ranges, *ranges[:2]],
        ("ip", "sub/b.txt"): [
            *wide_ranges,
            "0.0.0.0",
            "0.0.0.1-3",
            "255.255.255.128-254",
            "10.1.2.3/024",
        ],
        ("ip", "c.txt"): ["10.1.2.3", "10.3.0.10"],
        ("ip", "errors only.txt"): ["nothing"],
        ("rule", "main.yaml"): rules,
        ("rule", "other.yaml"): ["- DOMAIN,mys.shop.example"],
        ("rule", "all.yaml"): ["- DOMAIN,", "- DOMAIN,anything", "- DOMAIN-KEYWORD,"],
        ("keyword", "words.txt"): [
            "he",
            "she",
            "his",
            "hers",
            "he",
            "",
            " ",
            "ouou",
            "😀a",
            "港",
            "é",
            "a\nb",
            "x" * 300,
        ],
        ("group", "one.jsonl"): groups,
        ("group", "two.jsonl"): [make_group_json("stranger", ["plain", "edge"])],
    }
    lines = (
        {"list_kind": kind, "file_name": name, "line_text": text}
        for (kind, name) in files
        for text in files[kind, name]
    )
    return with_ids("line_id", lines)


def _peer_fetches() -> list[dict]:
    peer_ips = """
        10.1.2.3 10.1.2.5 10.1.9.9 10.200.0.1 11.0.0.1 255.255.255.255 200.1.1.1 fd00::1 FD00:0:0:0:0:0:0:0001
        fd00:0:0:1:8000::5 fd00:0:0:1:: :: ::ffff:10.1.2.3 ::ffff:a01:203 1:2:3:4:5:6:7:: 1:2:3:4:5:6:1.2.3.4
        1:2:3:4::5:6:7:8 1::2::3 ::: :1:: fd00::1%eth0 fd00::12345 ::1.2.3 ::01.2.3.4 1:2:3:4:5:6:7 10.1.2.03
        10.1.2.3:80 unknown
    """.split()
    bodies = [
        None,
        b"",
        "\N{BYTE ORDER MARK}ushers 港".encode(),
        "\N{BYTE ORDER MARK}ushers é".encode("utf-16-le"),
        "\N{BYTE ORDER MARK}ououou &lt;".encode("utf-16-be"),
        b"\xff\xfeodd",
        b"\xef\xbb\xbf\xff she",
        "她 she 港湾".encode("gb18030"),
        '<META http-equiv="x" content="text/html; charset=ISO-8859-1">café &amp;amp; a+b%20c'.encode(
            "latin-1"
        ),
        '<meta name="a"><meta charset="windows-1252"><meta charset="gbk">“é”'.encode(
            "cp1252"
        ),
        '<meta charset="x-local">é &#37;41 %ff 100% %E6%B8%AF &copy &#x110000;'.encode(),
        b'<meta charset="utf-8">caf\xe9 he &eacute;',
        b'<meta charset="hex">00',
        b"<p>charset=latin-1 </p>",
        b"\x89\xff\x00\x01",
    ]
    times = [
        NOON,
        NOON + timedelta(minutes=59),
        NOON + timedelta(hours=12),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    rows = mixed(
        10,
        90,
        fetched_at=times,
        peer_ip=[*peer_ips, None, "", " 10.1.2.3", "10.1.2.3\n"],
        is_html=[True, False],
        body=bodies,
    )
    return with_ids(
        "fetch_id", [*rows, {"fetched_at": NOON - timedelta(days=1), "is_html": False}]
    )


def _events() -> list[dict]:
    now = datetime(2024, 2, 1)
    hour_offsets = {
        None: [-9],
        1: [None],
        2: [-30, -1.5, -1.5, None],
        3: [0],
        4: [5],
        5: [-0.01],
    }
    event_times = (
        (user, hours if hours is None else now + timedelta(hours=hours))
        for user in hour_offsets
        for hours in hour_offsets[user]
    )
    return [{"event_id": 1, "user_id": user, "ts": time} for user, time in event_times]


TEXTS = [None, "", "ushers", "ououou", "😀a😀a港 é É", "a\nb", "😀he" * 400, "x" * 700]

EDGE_CASE_TABLES = {
    "entity_years": _entity_years(),
    "entity_csv_lines": _entity_csv_lines(),
    "entity_exits": _entity_exits(),
    "chain_logs": _chain_logs(),
    "token_transfers": _token_transfers(),
    "token_registry": _token_registry(),
    "token_reports": _token_reports(),
    "stakes": _stakes(),
    "geo_networks": _geo_networks(),
    "geo_locations": _geo_locations(),
    "list_lines": _list_lines(),
    "peer_fetches": _peer_fetches(),
    "documents": with_ids("doc_id", ({"text": text} for text in TEXTS)),
    "events": _events(),
    "customer": with_ids("c_custkey", [{}] * 3),
}
