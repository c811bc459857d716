import re
from collections import Counter
from functools import cache
from ipaddress import (
    IPv4Address,
    IPv4Network,
    collapse_addresses,
    ip_address,
    ip_network,
    summarize_address_range,
)
from itertools import pairwise

from tests.brute_force.documents import parse_json_object
from tests.support import Record, group_by_key, to_epoch_micros

PUBLIC_SUFFIXES = ["example", "test", "invalid", "co.example", "net.test"]


def _parse_ip_text(text: str) -> tuple[str, int, int]:
    head, separator, tail = re.fullmatch("(?s)([^/-]*)([/-]?)(.*)", text).groups()
    first = IPv4Address(head)
    if not separator:
        return "single", int(first), int(first)
    if separator == "/" and not re.fullmatch("[0-9]{1,2}", tail):
        raise ValueError("no prefix length")
    if separator == "/" and int(tail) <= 32:
        block = IPv4Network(text, strict=False)
        return "cidr", int(block[0]), int(block[-1])
    last = IPv4Address(tail if "." in tail else f"{head.rpartition('.')[0]}.{tail}")
    if last < first:
        raise ValueError("reversed")
    form = "full_range" if "." in tail else "short_range"
    return (
        form,
        int(first) - str(first).endswith(".1"),
        int(last) + str(last).endswith(".254"),
    )


def _parse_ip_lines(tables):
    for line in tables.lines("ip"):
        if text := line.line_text.replace(" ", "").replace("--", "-").strip():
            try:
                form, first, last = _parse_ip_text(text)
                yield Record(line, form=form, first=first, last=last, error=None)
            except ValueError:
                yield Record(
                    line,
                    form="error",
                    first=None,
                    last=None,
                    error=line.line_text.strip(),
                )


def _get_valid_ranges(tables) -> list[Record]:
    return [line for line in _parse_ip_lines(tables) if line.form != "error"]


def ip_line_parse(tables):
    return [
        (line.line_id, line.form, line.first, line.last, line.error)
        for line in _parse_ip_lines(tables)
    ]


def ip_range_merge(tables):
    islands, max_end = [], -2
    for line in sorted(_get_valid_ranges(tables), key=lambda line: line.first):
        if line.first > max_end + 1:
            islands.append([])
        islands[-1].append(line)
        max_end = max(max_end, line.last)
    for lines in islands:
        first = lines[0].first
        last = max(line.last for line in lines)
        yield first, last, last - first + 1, len(lines), len(
            {line.file_name for line in lines}
        )


def _cidr_blocks_by_file(tables):
    for file_name, lines in group_by_key(
        _get_valid_ranges(tables), lambda line: line.file_name
    ).items():
        range_blocks = (
            summarize_address_range(IPv4Address(line.first), IPv4Address(line.last))
            for line in lines
        )
        yield from (
            (file_name, block)
            for block in collapse_addresses(
                block for blocks in range_blocks for block in blocks
            )
        )


def resolved_networks(tables):
    for file_name, block in _cidr_blocks_by_file(tables):
        yield from (
            (file_name, str(subnet), subnet.num_addresses)
            for subnet in block.subnets(new_prefix=max(24, block.prefixlen))
        )


def address(text: str | None):
    try:
        return None if "%" in text else ip_address(text)
    except (TypeError, ValueError):
        return None


def network(text: str):
    try:
        return (
            ip_network(text, strict=False)
            if re.fullmatch("[^%]*/[0-9]+", text)
            else None
        )
    except ValueError:
        return None


def _build_network_lookup(tables):
    """Return a function that maps an IP address to all network rows containing it, longest prefix first."""
    rows = [
        Record(row, block=block)
        for row in tables.geo_networks
        if (block := network(row.network))
    ]
    rows.sort(key=lambda row: (-row.block.prefixlen, row.network))
    ranges = [
        (row.block.version, int(row.block[0]), int(row.block[-1]), row) for row in rows
    ]

    @cache
    def find_networks(ip) -> list[Record]:
        version, ip_int = (ip.version, int(ip)) if ip else (0, 0)
        return [
            row
            for family, first, last, row in ranges
            if first <= ip_int <= last and family == version
        ]

    return find_networks


def _countries_by_geoname_id(tables) -> dict:
    return {
        row.geoname_id: (row.country_iso_code, row.country_name)
        for row in tables.geo_locations
    }


def ip_country_lookup(tables):
    find_networks = _build_network_lookup(tables)
    countries = _countries_by_geoname_id(tables)
    for fetch in tables.peer_fetches:
        rows = find_networks(address(fetch.peer_ip))
        longest_match = (
            (rows[0].network, *countries.get(rows[0].geoname_id, (None, None)))
            if rows
            else (None, None, None)
        )
        yield fetch.fetch_id, fetch.peer_ip, *longest_match, next(
            (row.network for row in rows if row.block.num_addresses > 1), None
        )


def ip_location_count(tables):
    find_networks = _build_network_lookup(tables)
    fetches_by_hour = group_by_key(
        tables.peer_fetches,
        lambda fetch: fetch.fetched_at.replace(minute=0, second=0, microsecond=0),
    )
    for hour, fetches in fetches_by_hour.items():
        peers = {address(fetch.peer_ip) for fetch in fetches} - {None}
        locations = {
            row.network: row.geoname_id for peer in peers for row in find_networks(peer)
        }
        yield to_epoch_micros(hour), len(peers), len(locations), len(
            set(locations.values())
        )


def ip_list_country_coverage(tables):
    find_networks = _build_network_lookup(tables)
    countries = _countries_by_geoname_id(tables)
    totals = Counter()
    networks = [
        block
        for row in tables.geo_networks
        if (block := network(row.network)) and block.version == 4
    ]
    boundaries = {
        bound for block in networks for bound in (int(block[0]), int(block[-1]) + 1)
    }
    for file_name, block in _cidr_blocks_by_file(tables):
        start, end = int(block[0]), int(block[-1]) + 1
        for low, high in pairwise(
            sorted(
                {start, end, *(bound for bound in boundaries if start < bound < end)}
            )
        ):
            rows = find_networks(IPv4Address(low))
            totals[
                file_name,
                countries.get(rows[0].geoname_id, [None])[0] if rows else None,
            ] += (
                high - low
            )
    return [(*key, count) for key, count in totals.items()]


def imported_networks(tables):
    countries = _countries_by_geoname_id(tables)
    for row in tables.geo_networks:
        block = network(row.network)
        is_known_location = {row.geoname_id, row.registered_country_geoname_id} <= {
            None,
            *countries,
        }
        status = (
            "bad_network"
            if not block
            else "loaded" if is_known_location else "unknown_location"
        )
        range_fields = (
            (
                block.version,
                block.prefixlen,
                block[0].packed.hex(),
                block[-1].packed.hex(),
            )
            if block
            else [None] * 4
        )
        country_name = countries.get(row.geoname_id, (None, None))[1]
        yield row.network, status, *range_fields, row.geoname_id, country_name, row.is_anonymous_proxy


def redundant_rules(lines):
    @cache
    def get_registered_domain(host: str) -> str | None:
        suffix = max(
            (s for s in PUBLIC_SUFFIXES if f".{host}".endswith(f".{s}")),
            key=len,
            default=None,
        )
        match = suffix and re.search(rf"[^.]+\.{re.escape(suffix)}\Z", host)
        return match and match[0]

    def covers(a, b) -> bool:
        if (a.pattern, a.host) == (b.pattern, b.host) or a.host not in b.host:
            return False
        is_subdomain = (
            f".{b.host}".endswith(f".{a.host}")
            and get_registered_domain(a.host)
            and get_registered_domain(a.host) == get_registered_domain(b.host)
        )
        return a.pattern == "DOMAIN-KEYWORD" or (
            a.pattern == "DOMAIN-SUFFIX" and is_subdomain
        )

    rules = []
    for line in lines:
        text = line.line_text.lstrip(" ")
        entry = text[2:].strip() if text.startswith("- ") else ""
        entry = (
            entry[1:-1]
            if len(entry) > 1 and entry[0] == entry[-1] and entry[0] in "'\""
            else entry
        )
        if entry.startswith("DOMAIN") and entry.count(",") == 1:
            pattern, host = entry.split(",")
            rules.append(
                Record(line, pattern=pattern.strip().upper(), host=host.strip())
            )
    for file_name, file_rules in group_by_key(
        rules, lambda rule: rule.file_name
    ).items():
        for rule in file_rules:
            if covering := next(
                (other for other in file_rules if covers(other, rule)), None
            ):
                yield rule.line_id, file_name, rule.pattern, rule.host, covering.line_id, covering.pattern, covering.host


def selector_group_filter(tables):
    groups = [
        (line, parse_json_object(line.line_text) or {})
        for line in tables.lines("group")
    ]
    selectors = [
        (line, group)
        for line, group in groups
        if group.get("type") == "Selector" and isinstance(group.get("name"), str)
    ]
    selector_keys = {(line.file_name, group["name"]) for line, group in selectors}
    for line, group in selectors:
        members = (
            [item for item in group["all"] if isinstance(item, str)]
            if isinstance(group.get("all"), list)
            else []
        )
        is_base = not any(
            (line.file_name, member) in selector_keys for member in members
        )
        if is_base:
            members = [
                item
                for item in members
                if re.search("relay|edge", item)
                and not re.search("trial|expired", item)
            ]
            members.sort(key=lambda member: ("港" not in member, member))
        yield line.line_id, line.file_name, group["name"], is_base, members
