import csv

import pytest

from tallymill.plans.network.domains import (
    check_rule_lists,
    parse_rules,
    read_public_suffixes,
    find_redundant_rules,
)
from tallymill.plans.network.geo import compute_country_coverage
from tallymill.plans.network.geo_loading import import_geo
from tallymill.plans.network.ip_lists import resolve_ip_lists
from tallymill.plans.network.selectors import filter_selectors
from tallymill.sources.catalog import read_list_lines, read_table
from tallymill.sources.constraints import ConstraintError
from tallymill.sources.literals import create_literal_df
from tallymill.sources.stored_table import StoredTable
from tests.brute_force import network as brute_force
from tests.support import (
    Tables,
    assert_same_rows,
    read_part_file_lines,
    group_by_key,
    write_text,
)


@pytest.fixture
def suffixes(spark, tmp_path):
    return read_public_suffixes(
        spark,
        write_text(
            tmp_path / "suffixes.dat",
            ["// a comment", "", *brute_force.PUBLIC_SUFFIXES],
        ),
    )


def test_resolve_ip_lists_matches_standard_library(scattered, tmp_path, odd_dir):
    tables = Tables(odd_dir)
    for name, lines in group_by_key(
        tables.lines("ip"), lambda line: line.file_name
    ).items():
        write_text(tmp_path / "in" / name, [line.line_text for line in lines])
    assert_same_rows(
        resolve_ip_lists(scattered, [tmp_path / "in"], tmp_path / "out"),
        brute_force.resolved_networks(tables),
    )


def test_resolve_ip_lists_writes_networks_errors_and_counts(spark, tmp_path):
    ip_lists = {
        "a": ["10.0.10.1-10.0.11.254", " 9.9.9.9-1 ", "9.0.0.7", "# b", "10.0.10.5"],
        "b": ["1.1.1.0/30", ""],
        "c": ["x"],
    }
    paths = [write_text(tmp_path / name, lines) for name, lines in ip_lists.items()]
    resolve_ip_lists(spark, paths, tmp_path / "out")
    written = {
        f"{partition_dir.parent.name}/{partition_dir.name[-1]}": read_part_file_lines(
            partition_dir
        )
        for partition_dir in tmp_path.glob("out/*/file_name=*")
    }
    assert written == {
        "networks/a": ["9.0.0.7/32", "10.0.10.0/24", "10.0.11.0/24"],
        "networks/b": ["1.1.1.0/30"],
        "errors/a": ["9.9.9.9-1", "# b"],
        "errors/c": ["x"],
    }
    assert_same_rows(
        StoredTable(spark, tmp_path / "out/address_counts").read(),
        [("a", 513), ("b", 4), ("c", 0)],
    )


def test_country_coverage_of_full_ipv4_address_space(spark, odd_dir):
    ranges = create_literal_df(
        spark,
        [("all", 0, 2**32 - 1)],
        "file_name string, first_ip bigint, last_ip bigint",
    )
    nested_networks = [
        ("0.0.0.0/0", 1),
        ("10.0.0.0/8", 2),
        ("10.0.0.0/24", None),
        ("10.0.0.0/32", 1),
    ]
    networks = create_literal_df(
        spark, nested_networks, "network string, geoname_id bigint"
    )
    coverage = compute_country_coverage(
        ranges, networks, read_table(spark, odd_dir, "geo_locations")
    )
    assert_same_rows(
        coverage,
        [
            ("all", "XA", 2**32 - 2**24 + 1),
            ("all", "NA", 2**24 - 256),
            ("all", None, 255),
        ],
    )


def test_find_redundant_rules_matches_pairwise_comparison(spark, data_dir, suffixes):
    result = find_redundant_rules(
        parse_rules(read_list_lines(spark, data_dir, "rule")), suffixes
    )
    assert_same_rows(
        result, brute_force.redundant_rules(Tables(data_dir).lines("rule"))
    )


def test_check_rule_lists_reports_line_numbers(spark, tmp_path, suffixes):
    path = write_text(
        tmp_path / "a.yaml",
        ["payload:", "  - DOMAIN,a.b.test", "  - DOMAIN-SUFFIX,b.test"],
    )
    expected = [(2, "a.yaml", "DOMAIN", "a.b.test", 3, "DOMAIN-SUFFIX", "b.test")]
    assert_same_rows(check_rule_lists(spark, [path], suffixes), expected)


def test_wildcard_and_exception_suffixes(spark):
    domains = ["shop.wild", "own.wild", "a.shop.wild"]
    rules = [("DOMAIN-SUFFIX", domain) for domain in domains] + [
        ("DOMAIN", f"x.{domain}") for domain in domains
    ]
    schema = "line_id int, file_name string, pattern string, host string"
    rules_df = create_literal_df(
        spark, [(line_id, "f", *rule) for line_id, rule in enumerate(rules)], schema
    )
    result = find_redundant_rules(
        rules_df, create_literal_df(spark, [["*.wild"], ["!own.wild"]], "suffix string")
    )
    assert_same_rows(result.select("host"), [("x.own.wild",), ("x.a.shop.wild",)])


def test_geo_import_loads_quarantines_and_overwrites(spark, tmp_path, odd_dir):
    def write_csv(name: str, rows: list[dict]) -> str:
        with open(tmp_path / name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file, quoting=csv.QUOTE_STRINGS).writerows(
                [rows[0], *(row.values() for row in rows)]
            )
        return str(tmp_path / name)

    def read_output(name: str):
        return StoredTable(spark, tmp_path / "out" / name).read()

    tables = Tables(odd_dir)
    locations_path = write_csv("locations.csv", tables.geo_locations)
    network_paths = [
        write_csv(f"{is_ipv6}.csv", rows)
        for is_ipv6, rows in group_by_key(
            tables.geo_networks, lambda row: ":" in row.network
        ).items()
    ]
    result = import_geo(
        spark, locations_path, network_paths, tmp_path / "out", multiline=True
    )
    columns = "network status family prefix_length first_hex last_hex geoname_id country_name is_anonymous_proxy".split()
    expected = list(brute_force.imported_networks(tables))
    assert_same_rows(result.select(*columns), expected)
    assert_same_rows(read_output("locations"), tables.geo_locations)
    assert_same_rows(
        read_output("networks").select("network"),
        [row[:1] for row in expected if row[1] == "loaded"],
    )
    assert_same_rows(
        read_output("quarantine").select("network", "status"),
        [row[:2] for row in expected if row[1] != "loaded"],
    )

    malformed_path = write_text(
        tmp_path / "damaged.csv",
        [
            "header,,,,,",
            "1.0.0.0/8,1,,,0,1",
            "2.0.0.0/8,one,,,false,false",
            "3.0.0.0/8,1,,,,f",
        ],
    )
    import_geo(spark, locations_path, [malformed_path], tmp_path / "out")
    assert_same_rows(
        read_output("networks").select("network", "is_satellite_provider"),
        [("1.0.0.0/8", True)],
    )
    assert_same_rows(
        read_output("quarantine").select("network", "status"),
        [("2.0.0.0/8", "bad_record"), ("3.0.0.0/8", "bad_record")],
    )

    with pytest.raises(ConstraintError, match="geoname_id must be unique"):
        import_geo(
            spark,
            write_csv("twice.csv", tables.geo_locations * 2),
            network_paths,
            tmp_path / "out",
        )
    assert_same_rows(read_output("locations"), tables.geo_locations)


@pytest.mark.parametrize(
    ("include", "exclude", "kept"),
    [("^a, 2$", "", ["b2", "a1", "a3"]), ("", " 1,,3 ", ["b2", "c"])],
)
def test_filter_selectors_applies_include_and_exclude_patterns(
    spark, include, exclude, kept
):
    schema = "line_id int, file_name string, group_name string, members array<string>"
    selectors = create_literal_df(
        spark, [(1, "f", "g", ["a3", "c", "b2", "a1"])], schema
    )
    assert (
        filter_selectors(selectors, include, exclude, preferred="b").first().members
        == kept
    )
