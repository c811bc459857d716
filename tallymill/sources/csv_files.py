"""CSV readers and writers: strict typed parsing that classifies every input line, and formatted exports."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tallymill.functions.columns import quoted
from tallymill.functions.numbers import format_whole_number
from tallymill.operators.ordering import with_running_sum
from tallymill.session import WIDE_ROW_CONFIG, defaults
from tallymill.sources.lines import read_lines
from tallymill.sources.scratch import materialize

# Standard CSV dialect: embedded quotes are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "NULL", "NaN")

_INTEGER_PATTERN = "[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TEXT_PATTERN = '"(?:[^"]++|"")*+"|(?!")[^,]*+'


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    *,
    header_mark: str,
    required: Collection[str] = (),
    records_first: bool = False,
) -> DataFrame:
    """Read CSV files with one record per line, using a ``schema`` of string and numeric columns.

    Every line becomes a row with ``file_name``, ``line_id`` and a ``line_kind``:

    - ``header``: a first line whose first field is ``header_mark``, so the header is optional per file
    - ``record``: all fields are present and well-formed, and the ``required`` ones are not null
    - ``empty`` for an empty line, otherwise ``rejected``, with the raw line kept in ``line_text``

    A first line that matches ``header_mark`` and is also a valid record is classified as a header,
    unless ``records_first`` is set.
    """
    struct_type = StructType.fromDDL(schema)
    lines_df = read_lines(
        spark, paths, lambda df: _parse_lines(df, struct_type, header_mark, required)
    )
    is_header = "line_id = 1 AND _has_mark" + " AND NOT _is_record" * records_first
    line_kind = F.expr(f"""
        CASE WHEN {is_header} THEN 'header' WHEN _is_record THEN 'record'
             WHEN line_text = '' THEN 'empty' ELSE 'rejected' END""")
    return lines_df.withColumn("line_kind", line_kind).drop("_has_mark", "_is_record")


def _field_pattern(field: StructField) -> str:
    if not isinstance(field.dataType, NumericType):
        return f"(?>{_TEXT_PATTERN})"
    number_pattern = (
        _INTEGER_PATTERN
        if isinstance(field.dataType, IntegralType)
        else _DECIMAL_PATTERN
    )
    value_pattern = "|".join(
        [number_pattern, *sorted(NULL_TOKENS, key=len, reverse=True)]
    )
    # Fast path: most fields are just a few digits, so try that alternative first.
    return f'(?>[0-9]++(?=,)|"(?:{value_pattern})"|{value_pattern})'


def _parse_lines(
    lines_df: DataFrame, schema: StructType, header_mark: str, required: Collection[str]
) -> DataFrame:
    # Spark's CSV parser pads short lines and accepts "1f" or "Infinity" as numbers, so validate each line
    # with a regex first. On matching lines, the parser returns null for any numeric field it cannot parse.
    line = F.col("line_text")
    is_well_formed = line.rlike(rf"^{','.join(map(_field_pattern, schema))}\z")
    parsed_fields = F.from_csv(
        F.when(is_well_formed, line), schema.toDDL(), {**CSV_OPTIONS, "nullValue": "NA"}
    )

    def normalize_nulls(field: StructField) -> str:
        name = quoted(field.name)
        if isinstance(field.dataType, NumericType):
            return f"if(isnan(_fields.{name}), NULL, _fields.{name}) AS {name}"
        return f"if(_fields.{name} IN {NULL_TOKENS}, NULL, _fields.{name}) AS {name}"

    is_record = F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in ["_fields", *required])
    )
    validation_columns = {
        "_is_record": is_record,
        "_has_mark": F.substring_index(line, ",", 1).isin(
            header_mark, f'"{header_mark}"'
        ),
        "line_text": F.when(~is_record, line),
    }
    parsed_df = lines_df.withColumn("_fields", parsed_fields).selectExpr(
        "*", *map(normalize_nulls, schema)
    )
    return parsed_df.withColumns(validation_columns).drop("_fields")


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    *,
    header: bool,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files using ``schema``. An empty field is null, whereas ``""`` is an empty string.

    Booleans accept common database export formats (``1``, ``t``, ``true``, ``yes``); invalid values become null.
    If ``schema`` has a ``malformed_line string`` column, it captures corrupt records. ``multiline``
    allows line breaks inside quoted fields, but makes the files non-splittable.
    """
    struct_type = StructType.fromDDL(schema)
    bool_columns = [
        field.name for field in struct_type if field.dataType == BooleanType()
    ]
    read_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in bool_columns else f
            for f in struct_type
        ]
    )
    # With the default nullValue, quoted empty strings would also be read as null.
    reader = spark.read.options(
        **CSV_OPTIONS, nullValue="\0", columnNameOfCorruptRecord="malformed_line"
    )
    df = reader.csv(
        [str(path) for path in paths], read_schema, header=header, multiLine=multiline
    )
    return df.withColumns({name: df[name].try_cast("boolean") for name in bool_columns})


def read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw text of each CSV record into a ``record`` column, preserving line breaks inside quotes.

    A line with an odd number of quotes starts or ends a multiline record. Lines are only numbered and
    reassembled if the input contains such a line.
    """
    quote_parity = "regexp_count(line_text, '\"') % 2"
    lines_df = spark.read.text(path, lineSep="\n").toDF("line_text")
    if lines_df.where(f"contains(line_text, '\"') AND {quote_parity} = 1").isEmpty():
        return lines_df.toDF("record")
    position_exprs = [
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS seq",
    ]
    indexed_df = materialize(
        lines_df.selectExpr("line_text", f"{quote_parity} AS toggles", *position_exprs),
        "lines",
    )
    running_sum_df = with_running_sum(
        indexed_df, ["file"], ["split", "seq"], "toggles", "toggled", "_total"
    )
    is_single_line = F.expr("toggles = 0 AND toggled % 2 = 0")
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "seq", "line_text")))[
        "line_text"
    ]
    multiline_df = (
        running_sum_df.where(~is_single_line)
        .groupBy("file", F.expr("(toggled + 1) DIV 2"))
        .agg(F.array_join(sorted_lines, "\n").alias("record"))
    )
    return multiline_df.select("record").union(
        running_sum_df.where(is_single_line).select("line_text")
    )


def write_csv(
    df: DataFrame, path: str, *, header: bool = True, decimals: int | None = None
) -> None:
    """Write UTF-8 CSV files to the new directory ``path``. Null, NaN and empty strings become empty fields.

    Floating-point columns are written in fixed-point notation with ``decimals`` places, or left unrounded
    if ``decimals`` is None. With 0 places, values are rounded half to even.
    """
    float_columns = [
        quoted(name) for name, dtype in df.dtypes if dtype in ("float", "double")
    ]
    columns = [quoted(name) for name in df.columns]
    if decimals is None or not float_columns:
        output_exprs = {name: f"nanvl({name}, NULL)" for name in float_columns}
    else:
        # Format the values as a single array to keep the query plan small regardless of the column count.
        values = F.expr(f"cast(array({', '.join(float_columns)}) AS array<double>)")
        df = df.withColumn(
            "_texts", F.transform(values, lambda value: _format_number(value, decimals))
        )
        output_exprs = {
            name: f"_texts[{index}]" for index, name in enumerate(float_columns)
        }
    writer = df.selectExpr(
        *(f"{output_exprs.get(name, name)} AS {name}" for name in columns)
    ).write
    with defaults(df.sparkSession, WIDE_ROW_CONFIG):
        writer.options(**CSV_OPTIONS).csv(
            path, header=header, emptyValue="", encoding="UTF-8", lineSep="\n"
        )


def _format_number(value: Column, decimals: int) -> Column:
    fixed_point = F.when(
        F.abs(value) < math.inf, F.format_string(f"%.{decimals}f", value)
    )
    infinity_text = F.when(value == math.inf, "inf").when(value == -math.inf, "-inf")
    return F.coalesce(
        fixed_point if decimals else format_whole_number(value), infinity_text
    )
