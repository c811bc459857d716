import math
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from tallymill.sources.constraints import (
    ConstrainedTable,
    ConstraintError,
    with_constraints,
)
from tallymill.sources.csv_files import read_csv, write_csv
from tallymill.sources.lines import read_lines, write_lines
from tallymill.sources.literals import create_literal_df
from tallymill.sources.scratch import materialize, get_checkpoint_dir
from tallymill.sources.stored_table import StoredTable
from tests.support import (
    assert_same_rows,
    read_part_file_lines,
    session_settings,
    write_text,
)


def ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_read_returns_latest_overwrite_and_subsequent_appends(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert ids(StoredTable(spark, tmp_path)) == [0, 10, 11]
    assert table.superseded() == [f"{tmp_path}/00000001.append"]


def test_table_is_seeded_with_initial_rows(spark, tmp_path):
    table = StoredTable(spark, tmp_path, initial=spark.range(2))
    table.append(spark.range(5, 6))
    assert ids(table) == [0, 1, 5]
    table.replace(table.read().where("id > 0"))
    assert ids(table) == [1, 5]


@pytest.mark.parametrize("rows", [[(1, "007")], []])
def test_partition_column_types_are_preserved(spark, tmp_path, rows):
    StoredTable(spark, tmp_path).replace(
        create_literal_df(spark, rows, "id int, part string"), partition_by=["part"]
    )
    assert_same_rows(StoredTable(spark, tmp_path).read(), rows)


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.append])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(3))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id < 7, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        write(table, failing_df)
    assert ids(StoredTable(spark, tmp_path)) == [0, 1, 2]
    table.append(spark.range(3, 4))
    assert ids(table) == [0, 1, 2, 3]


def test_constraints_are_persisted_and_violations_reject_entire_insert(spark, tmp_path):
    schema_ddl = "id int, code string"
    ConstrainedTable(
        spark,
        tmp_path,
        with_constraints(
            StructType.fromDDL(schema_ddl), required=["id"], unique=["id", "code"]
        ),
    )
    table = ConstrainedTable(spark, tmp_path, StructType.fromDDL(schema_ddl))
    table.insert(create_literal_df(spark, [(1, "a"), (2, None), (3, None)], schema_ddl))
    violations = {
        "id must not be null": (None, "c"),
        "id must be unique": (4, "c"),
        "code must be unique": (5, "a"),
    }
    for message, row in violations.items():
        with pytest.raises(ConstraintError, match=f"^{message}$"):
            table.insert(create_literal_df(spark, [(4, "b"), row], schema_ddl))
    assert ids(table) == [1, 2, 3]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    large_file_lines = [
        f"line {number}" if number % 7 else "" for number in range(3000)
    ]
    paths = [
        write_text(tmp_path / "a b/50%+.txt", large_file_lines),
        write_text(tmp_path / "c/crlf.txt", ["é", "x\ry"], "\r\n"),
    ]
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines_df = read_lines(spark, paths)
    expected = [
        ("a b/50%+.txt", number, text)
        for number, text in enumerate(large_file_lines, start=1)
    ]
    assert_same_rows(
        lines_df, [*expected, ("c/crlf.txt", 1, "é"), ("c/crlf.txt", 2, "x\ry")]
    )


@pytest.mark.parametrize(
    ("path", "name"),
    [("", "in/a.txt"), ("in", "a.txt"), ("in/a.txt", "a.txt"), ("*/*.txt", "in/a.txt")],
)
def test_file_names_are_relative_to_input_path(spark, tmp_path, path, name):
    write_text(tmp_path / "in/a.txt", ["x"])
    assert_same_rows(read_lines(spark, [tmp_path / path]), [(name, 1, "x")])


def test_large_file_is_written_as_ordered_part_files(scattered, tmp_path):
    rows = [
        ("long/é=1.txt", number, str(number * 7 % 500)) for number in range(1, 501)
    ] + [("short", 1, "")]
    lines_df = create_literal_df(
        scattered, rows[::-1], "file_name string, line_id bigint, line_text string"
    )
    write_lines(lines_df.repartition(3), f"{tmp_path}/out")
    assert len(list(tmp_path.glob("out/file_name=long*/part-*"))) > 1
    assert_same_rows(read_lines(scattered, [tmp_path / "out"]), rows)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, ["name,x", '" a,""b""",2.5', ","]),
        ({"header": False, "decimals": 0}, ['" a,""b""",2', ","]),
        ({"header": False, "decimals": 2}, ['" a,""b""",2.50', ","]),
    ],
)
def test_write_csv_format_options(spark, tmp_path, options, expected):
    df = create_literal_df(
        spark, [(' a,"b"', 2.5), ("", math.nan)], "name string, x float"
    )
    write_csv(df.coalesce(1), f"{tmp_path}/out", **options)
    assert read_part_file_lines(tmp_path / "out") == expected


def test_read_csv_distinguishes_null_from_empty_string(spark, tmp_path):
    path = write_text(tmp_path / "a.csv", ["1,", '2,""', "3, NA "])
    assert_same_rows(
        read_csv(spark, [path], "id int, name string", header=False),
        [(1, None), (2, ""), (3, " NA ")],
    )
