import csv
import math
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np

from tallymill.sources.catalog import COMPANY_FIELDS, MEASURES
from tests.support import Record, group_by_key


def is_present(value) -> bool:
    return value is not None and not (isinstance(value, float) and math.isnan(value))


def parse_related_ids(row) -> list[str]:
    return [item for item in (row.id2 or "").split("&&&") if len(item) == 32]


def entity_relation_groups(tables):
    rows = group_by_key(
        (row for row in tables.entity_years if row.id1 is not None), lambda row: row.id1
    )
    components = {company: {company} for company in rows}
    for company in rows:
        for related_id in {
            item
            for row in rows[company]
            for item in parse_related_ids(row)
            if item in rows
        }:
            smaller, larger = sorted(
                [components[company], components[related_id]], key=len
            )
            if smaller is not larger:
                larger |= smaller
                components.update(dict.fromkeys(smaller, larger))
    for members in {id(members): members for members in components.values()}.values():
        max_s21 = max(
            (
                row.s21
                for member in members
                for row in rows[member]
                if is_present(row.s21)
            ),
            default=None,
        )
        component_id = min(members)
        yield from ((member, component_id, len(members), max_s21) for member in members)


def entity_rounding(tables):
    context = Context(prec=80, rounding=ROUND_HALF_UP)
    for row in tables.entity_years:
        a, b = (
            Decimal(repr(x)) if is_present(x) and abs(x) < 1e15 else None
            for x in (row.d22a, row.d22b)
        )
        amount = None if a is None else context.quantize(a, Decimal("0.01"))
        product = (
            None
            if None in (a, b)
            else context.quantize(context.multiply(a, b), Decimal(1))
        )
        yield row.row_id, amount, product, (
            None if a is None else f"{amount:zf}".rstrip("0").rstrip(".")
        )


def entity_csv_export(tables):
    def format_field(value) -> str:
        if not is_present(value):
            return ""
        if isinstance(value, str) and re.search('[,"\r\n]', value):
            return '"' + value.replace('"', '""') + '"'
        return f"{value:.0f}" if isinstance(value, float) else str(value)

    for index, row in enumerate(
        sorted(tables.entity_years, key=lambda row: row.row_id)
    ):
        yield index, ",".join(
            [str(index), *(format_field(row[name]) for name in COMPANY_FIELDS)]
        )


def entity_column_profile(tables):
    for name, dtype in COMPANY_FIELDS.items():
        values = [row[name] for row in tables.entity_years if is_present(row[name])]
        null_count = len(tables.entity_years) - len(values)
        distinct = sorted(set(values))
        levels = distinct if len(distinct) <= 2 else None
        yield name, null_count, null_count > 0, len(distinct), *(
            (None, levels) if dtype == "string" else (levels, None)
        )


def entity_type_narrowing(tables):
    for name, old_type in {"row_id": "bigint", **COMPANY_FIELDS}.items():
        values = [row[name] for row in tables.entity_years if is_present(row[name])]
        if old_type == "string":
            continue
        if "int" not in old_type:
            new_type = (
                "float"
                if all(abs(value) < 3.4028234663852886e38 for value in values)
                else "double"
            )
        else:
            limits = {
                "tinyint": 2**7,
                "smallint": 2**15,
                "int": 2**31,
                "bigint": math.inf,
            }
            candidate_types = [
                dtype
                for dtype, limit in limits.items()
                if all(-limit < value < limit - 1 for value in values)
            ]
            new_type = candidate_types[0] if values else old_type
        yield name, old_type, new_type, min(map(float, values), default=None), max(
            map(float, values), default=None
        )


def entity_user_function(tables):
    for row in tables.entity_years:
        present_measures = [name for name in MEASURES if is_present(row[name])]
        yield row.row_id, len(present_measures), max(
            present_measures, key=row.get, default=None
        ), (None if row.id2 is None else len(row.id2))


def parse_record(line: str) -> Record | None:
    """Parse a CSV line into a typed record, or return None if it is malformed."""
    try:
        fields = dict(
            zip(COMPANY_FIELDS, next(csv.reader([line], strict=True)), strict=True)
        )
    except (csv.Error, ValueError):
        return None
    record = Record()
    for name, text in fields.items():
        dtype = COMPANY_FIELDS[name]
        if "int" in dtype:
            limit = 2**15 if dtype == "smallint" else 2**31
            if not re.fullmatch("[+-]?[0-9]+", text) or not -limit <= int(text) < limit:
                return None
            record[name] = int(text)
        elif text in ("", "NA", "NULL", "NaN"):
            record[name] = None
        elif dtype == "string":
            record[name] = text
        elif re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            record[name] = float(np.float32(text)) if dtype == "float" else float(text)
        else:
            return None
    return record
