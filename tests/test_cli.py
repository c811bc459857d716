import shutil
from pathlib import Path

import pytest

from tallymill.cli import check_constraints, main, read_table_or_parquet
from tallymill.plans.index import discover_queries
from tallymill.sources.stored_table import StoredTable
from tests.odd_tables import company, csv_line
from tests.support import assert_same_rows, read_part_file_lines, write_text

EXAMPLES = Path(__file__).parent.parent / "examples"


@pytest.fixture
def run(spark, tmp_path, odd_dir):
    return lambda command: main(
        command.format(tmp=tmp_path, data=odd_dir, examples=EXAMPLES).split()
    )


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_queries())


@pytest.mark.parametrize(
    ("line", "table", "rows"),
    [
        ("query entity_column_profile --data {data} --output {tmp}", "", 55),
        (
            "decode-logs {data}/chain_logs.parquet --abis {examples}/upgrade.abi.json --output {tmp}",
            "",
            1,
        ),
        (
            "ledger {examples}/contracts.toml --data {data} --folder {tmp}",
            "positions",
            2,
        ),
        (
            "backfill {examples}/contracts.toml --data {data} --folder {tmp}/job --to-block 9 --output {tmp}",
            "",
            0,
        ),
        ("status {data}/stakes.parquet --at 1708628400 --output {tmp}", "", 3),
        (
            "compact {data}/stakes.parquet --key stake_id --files 2 --output {tmp}",
            "",
            260,
        ),
        ("profile-columns {data}/token_registry.parquet --output {tmp}", "", 11),
        ("clone stakes --data {data} --output {tmp}", "stakescopy", 260),
        ("employees 12 --seed 3 --output {tmp}", "", 12),
    ],
)
def test_command_writes_output_table(spark, run, tmp_path, line, table, rows):
    run(line)
    assert StoredTable(spark, tmp_path / table).read().count() == rows


def test_indicators_with_example_profile(spark, run, tmp_path):
    write_text(tmp_path / "deliveries/2023.csv", [csv_line(company(1), company(2))])
    write_text(
        tmp_path / "deliveries/2024.csv",
        [csv_line(company(2), s21="8"), csv_line(company(3))],
    )
    write_text(tmp_path / "exits/cancel.csv", [f"{company(3)},2001-01-01"])
    write_text(tmp_path / "exits/revoke.csv", [])
    profile = (EXAMPLES / "indicators.toml").read_text()
    (tmp_path / "profile.toml").write_text(
        profile.replace('"deliveries/', f'"{tmp_path}/deliveries/').replace(
            '"exits/', f'"{tmp_path}/exits/'
        )
    )
    run("indicators {tmp}/profile.toml --output {tmp}/out")
    [scores_path] = tmp_path.glob("out/scores/*/companies")
    assert_same_rows(
        StoredTable(spark, scores_path).read().select("s21_avg", "s21_avg_score"),
        [(8.0, 5), (None, None)],
    )


def test_decode_files_search_and_filter_groups(spark, run, tmp_path):
    (tmp_path / "page.html").write_bytes("港 &lt; 港".encode("gb18030"))
    write_text(tmp_path / "words.txt", ["港", "<"])
    run("decode-files {tmp}/page.html --html --output {tmp}/texts")
    run("search {tmp}/texts --keywords {tmp}/words.txt --output {tmp}/hits")
    hits_df = (
        StoredTable(spark, tmp_path / "hits").read().select("keyword", "start_index")
    )
    assert_same_rows(hits_df, [("港", 0), ("<", 2), ("港", 4)])

    write_text(
        tmp_path / "groups.jsonl",
        ['{"name": "g", "type": "Selector", "all": ["c", "b", "a"]}'],
    )
    run("filter-groups {tmp}/groups.jsonl --exclude b --output {tmp}/groups")
    assert StoredTable(spark, tmp_path / "groups").read().first().members == ["a", "c"]


def test_archive_and_lookup(spark, run, tmp_path):
    spark.sql("SELECT 1 AS request_id, 4900000 AS from_block").write.parquet(
        f"{tmp_path}/requests"
    )
    run("archive-logs {data}/chain_logs.parquet --archive {tmp}/archive")
    run(
        "lookup receipts --requests {tmp}/requests --archive {tmp}/archive --output {tmp}/found"
    )
    assert_same_rows(
        read_table_or_parquet(spark, f"{tmp_path}/found")
        .select("block_number")
        .distinct(),
        [(4_900_000,)],
    )

    backfill_command = (
        "backfill {examples}/contracts.toml --data {data} --from-block 100"
    )
    run(
        backfill_command
        + " --folder {tmp}/one --output {tmp}/from_archive --archive {tmp}/archive"
    )
    run(backfill_command + " --folder {tmp}/other --output {tmp}/from_logs")
    assert_same_rows(
        read_table_or_parquet(spark, f"{tmp_path}/from_archive"),
        read_table_or_parquet(spark, f"{tmp_path}/from_logs"),
    )
    assert not read_table_or_parquet(spark, f"{tmp_path}/from_archive").isEmpty()


def test_partition_upsert_and_search(spark, run, tmp_path):
    changes_df = spark.sql(
        "SELECT 'upsert' AS operation, 9999 AS stake_id, 'New Moon' AS stake_name"
    )
    changes_df.write.parquet(f"{tmp_path}/feed")
    write_text(tmp_path / "searches.txt", ["moon"])
    run(
        "partition {data}/stakes.parquet --by round_no --key stake_id --output {tmp}/stakes"
    )
    run("apply-changes {tmp}/feed --table {tmp}/stakes --batch 1")
    run(
        "search-words {tmp}/stakes --searches {tmp}/searches.txt --columns stake_name --output {tmp}/found"
    )
    assert_same_rows(
        read_table_or_parquet(spark, f"{tmp_path}/found").select("stake_id", "total"),
        [(9999, 1)],
    )


def test_update_delete_and_follow_changes(spark, run, tmp_path):
    spark.sql("SELECT id, 0 AS score FROM range(4)").write.parquet(f"{tmp_path}/rows")
    spark.sql(
        "SELECT 'update' AS operation, 0 AS id, id AS score FROM range(8)"
    ).write.parquet(f"{tmp_path}/inbox")
    run("partition {tmp}/rows --by id%2 --key id --output {tmp}/table")
    run("update {tmp}/table --assign score=if(id=2,20,30) --where id>1 --batch 1")
    run("delete {tmp}/table --where id=1 --batch 2")
    run(
        "follow-changes {tmp}/inbox --table {tmp}/table --folder {tmp}/feed --order score"
    )
    assert_same_rows(
        read_table_or_parquet(spark, f"{tmp_path}/table").drop("part_no"),
        [(0, 7), (2, 20), (3, 30)],
    )


def test_check_constraints_with_example_config(spark, tmp_path):
    session = spark.newSession()
    session.sql(
        "VALUES ('ship', 1), ('hull', 2) AS t(contract, token_id)"
    ).createTempView("token_registry")
    session.sql("VALUES (1), (2) AS t(ship_id)").createTempView("stakes")
    check_constraints(session, f"{EXAMPLES}/constraints.toml", output=str(tmp_path))
    assert_same_rows(
        StoredTable(spark, tmp_path).read(), [("stake_ship", "stakes", "2", 1)]
    )


def test_export_csv_flags(run, tmp_path):
    run("export-csv {data}/customer.parquet --key c_custkey --index --output {tmp}/out")
    assert read_part_file_lines(tmp_path / "out") == [
        "0,-10,,,,",
        "1,-7,,,,",
        "2,-4,,,,",
    ]


def test_stream_processes_available_files_and_stops(spark, run, tmp_path, odd_dir):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_dir}/chain_logs.parquet", tmp_path / "inbox")
    run("stream transfers --inbox {tmp}/inbox --folder {tmp}/job")
    assert StoredTable(spark, tmp_path / "job/transfers").read().count() == 45
