"""Command-line interface. Each ``@command`` function is a subcommand, and its parameters define the arguments."""

import argparse
import inspect
import json
import logging
import time
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.change_batches import (
    apply_batch,
    delete_from_partitions,
    create_partitioned_table,
    update_partitions,
)
from tallymill.operators.keywords import find_keywords
from tallymill.operators.ordering import with_row_index
from tallymill.operators.profiling import column_profile
from tallymill.operators.word_index import WordIndex
from tallymill.plans.entities import export, load
from tallymill.plans.entities.indicators import IndicatorProfile, run_indicators
from tallymill.plans.index import discover_queries
from tallymill.plans.ledger import events
from tallymill.plans.ledger.archive import BLOCKS_PER_PART, LogArchive
from tallymill.plans.ledger.layouts import KNOWN_EVENTS, layouts_from_abi
from tallymill.plans.ledger.owners import TokenContract
from tallymill.plans.ledger.sync import Ledger
from tallymill.plans.network import domains, geo_loading, ip_lists, selectors
from tallymill.plans.registry.checking import Reference, UniqueKey, find_violations
from tallymill.plans.registry.cloning import clone_tables
from tallymill.plans.stakes.status import (
    count_stakes,
    compute_status_at_ticks,
    status_messages,
)
from tallymill.plans.synthetic.rows import populate_employees
from tallymill.plans.text.decoding import decode_body_column
from tallymill.session import build_session
from tallymill.sources.catalog import read_table
from tallymill.sources.lines import read_lines
from tallymill.sources.partitioned_table import PartitionedTable
from tallymill.sources.stored_table import StoredTable
from tallymill.streaming.changes import ChangeFeed
from tallymill.streaming.ledger import BalanceTracker, OwnerTracker, TransferIngest
from tallymill.streaming.runner import read_parquet_stream
from tallymill.streaming.status import StatusPublisher

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def query(
    spark: SparkSession, name: str, *, data: str, output: str | None = None
) -> None:
    """Run a built-in query on a directory of tables."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"no query is called {name!r}; the command 'list' shows all")
    write_or_show(queries[name](spark, data), output)


@command
def load_companies(
    spark: SparkSession, paths: Sequence[str], *, output: str, exits: Sequence[str] = ()
) -> None:
    """Load company CSV files, excluding companies on the exit lists."""
    load.load_companies(spark, paths, exits, output)


@command
def load_deliveries(spark: SparkSession, inbox: str, *, output: str) -> None:
    """Load each directory of company CSV files, and fail if any is rejected for inconsistent headers."""
    if not load.load_deliveries(spark, inbox, output).where("NOT accepted").isEmpty():
        raise SystemExit(f"some deliveries were refused; see {output}/file_report")


@command
def split_companies(
    spark: SparkSession,
    paths: Sequence[str],
    *,
    output: str,
    buckets: int | None = None,
) -> None:
    """Split company CSV files into a wide dataset and a narrow relation-list dataset that join without a shuffle."""
    load.split_companies(spark, paths, output, buckets)


@command
def indicators(spark: SparkSession, profile: str, *, output: str) -> None:
    """Run or resume the indicator job defined by a TOML or JSON profile."""
    run_indicators(spark, IndicatorProfile.from_dict(_load_config(profile)), output)


@command
def compact(
    spark: SparkSession,
    table: str,
    *,
    key: Sequence[str],
    output: str,
    rows: int | None = None,
    megabytes: int | None = None,
    files: int | None = None,
) -> None:
    """Compact a Parquet dataset into evenly sized files sorted by key, targeting a row count, size or file count."""
    indexed_df = with_row_index(read_table_or_parquet(spark, table), key)
    export.compact(
        indexed_df, output, target_rows=rows, target_mb=megabytes, file_count=files
    )


@command
def profile_columns(
    spark: SparkSession, table: str, *, output: str | None = None
) -> None:
    """Count the missing and distinct values in every column of a Parquet dataset."""
    write_or_show(column_profile(read_table_or_parquet(spark, table)), output)


@command
def export_csv(
    spark: SparkSession,
    table: str,
    *,
    key: Sequence[str],
    output: str,
    header: bool = False,
    index: bool = False,
    decimals: int | None = None,
) -> None:
    """Export a Parquet dataset as CSV, sorted by key."""
    df = read_table_or_parquet(spark, table)
    export.export_csv(
        df, output, key, df.columns, header=header, index=index, decimals=decimals
    )


@command
def ledger(
    spark: SparkSession,
    contracts: str,
    *,
    data: str,
    folder: str,
    repair: bool = False,
    full: bool = False,
) -> None:
    """Sync transfers and refresh transferred (or all) tokens, or repair the registry from remote service reports."""
    job = _open_ledger(spark, contracts, data, folder)
    reports_df = read_table(spark, data, "token_reports")
    if repair:
        job.repair_from_reports(reports_df)
    else:
        job.sync_transfers(read_table(spark, data, "chain_logs"))
        job.refresh_tokens(reports_df, full=full)


@command
def backfill(
    spark: SparkSession,
    contracts: str,
    *,
    data: str,
    folder: str,
    from_block: int | None = None,
    to_block: int | None = None,
    archive: str | None = None,
    output: str | None = None,
) -> None:
    """Rescan a ledger's already processed blocks, backfill missing transfers, and list the affected tokens."""
    if archive:
        logs_df = LogArchive(spark, archive).between(from_block, to_block)
    else:
        logs_df = read_table(spark, data, "chain_logs")
    reports_df = read_table(spark, data, "token_reports")
    tokens_df = _open_ledger(spark, contracts, data, folder).backfill(
        logs_df, reports_df, from_block, to_block
    )
    write_or_show(tokens_df.where("recovered > 0"), output)


@command
def archive_logs(
    spark: SparkSession,
    logs: str,
    *,
    archive: str,
    blocks_per_part: int = BLOCKS_PER_PART,
) -> None:
    """Add raw logs to an archive partitioned by block range."""
    LogArchive(spark, archive, blocks_per_part).add(read_table_or_parquet(spark, logs))


@command
def lookup(
    spark: SparkSession,
    kind: str,
    *,
    requests: str,
    archive: str,
    output: str | None = None,
) -> None:
    """Look up archived logs, receipts or transactions for a table of ranges, or receipts by hash."""
    handlers = {
        "logs": LogArchive.lookup,
        "receipts": LogArchive.receipts,
        "transactions": LogArchive.transactions,
        "hashes": LogArchive.receipts_by_hash,
    }
    if kind not in handlers:
        raise SystemExit(f"the kind must be one of {', '.join(handlers)}")
    write_or_show(
        handlers[kind](
            LogArchive(spark, archive), read_table_or_parquet(spark, requests)
        ),
        output,
    )


@command
def partition(
    spark: SparkSession, table: str, *, by: str, key: Sequence[str], output: str
) -> None:
    """Partition a Parquet dataset by an integer SQL expression so that change batches can be applied to it."""
    create_partitioned_table(read_table_or_parquet(spark, table), output, by, key)


@command
def apply_changes(
    spark: SparkSession,
    changes: str,
    *,
    table: str,
    batch: int,
    order: Sequence[str] = (),
) -> None:
    """Apply a numbered batch of inserts, updates and deletes, rewriting only the affected partitions."""
    apply_batch(
        PartitionedTable(spark, table),
        read_table_or_parquet(spark, changes),
        batch,
        order=order,
    )


@command
def follow_changes(
    spark: SparkSession,
    inbox: str,
    *,
    table: str,
    folder: str,
    order: Sequence[str] = (),
    interval: str | None = None,
) -> None:
    """Stream change files from a directory, applying each exactly once. The first file determines the schema."""
    changes_df = read_parquet_stream(spark, inbox, spark.read.parquet(inbox).schema)
    ChangeFeed(PartitionedTable(spark, table), folder, order).start(
        changes_df, interval
    ).awaitTermination()


@command
def update(
    spark: SparkSession, table: str, *, assign: Sequence[str], where: str, batch: int
) -> None:
    """Apply name=SQL assignments to rows matching a condition, rewriting only the affected partitions."""
    assignments = {
        name.strip(): F.expr(expr)
        for name, _, expr in (spec.partition("=") for spec in assign)
    }
    update_partitions(PartitionedTable(spark, table), F.expr(where), assignments, batch)


@command
def delete(spark: SparkSession, table: str, *, where: str, batch: int) -> None:
    """Delete rows matching a condition, rewriting only the affected partitions."""
    delete_from_partitions(PartitionedTable(spark, table), F.expr(where), batch)


@command
def decode_logs(
    spark: SparkSession,
    logs: str,
    *,
    abis: Sequence[str] = (),
    event: str | None = None,
    contracts: Sequence[str] = (),
    from_block: int | None = None,
    to_block: int | None = None,
    output: str | None = None,
) -> None:
    """Decode raw logs using the built-in event layouts or the events defined in JSON ABI files."""
    layouts = (
        [layout for path in abis for layout in layouts_from_abi(_load_config(path))]
        if abis
        else KNOWN_EVENTS
    )
    filters = {
        "contracts": contracts or None,
        "from_block": from_block,
        "to_block": to_block,
    }
    write_or_show(
        events.decode_logs(
            read_table_or_parquet(spark, logs), layouts, event=event, **filters
        ),
        output,
    )


@command
def status(
    spark: SparkSession,
    stakes: str,
    *,
    at: int | None = None,
    output: str | None = None,
) -> None:
    """Compute each chain's status message as of now or a given time in epoch seconds."""
    counts_df = count_stakes(read_table_or_parquet(spark, stakes))
    write_or_show(
        status_messages(
            compute_status_at_ticks(counts_df, int(time.time()) if at is None else at)
        ),
        output,
    )


@command
def resolve_ips(spark: SparkSession, paths: Sequence[str], *, output: str) -> None:
    """Convert hand-written IP lists into merged network lists."""
    ip_lists.resolve_ip_lists(spark, paths, output)


@command
def check_rules(
    spark: SparkSession,
    paths: Sequence[str],
    *,
    suffixes: str,
    output: str | None = None,
) -> None:
    """Find redundant rules in domain rule lists."""
    write_or_show(
        domains.check_rule_lists(
            spark, paths, domains.read_public_suffixes(spark, suffixes)
        ),
        output,
    )


@command
def import_geo(
    spark: SparkSession, networks: Sequence[str], *, locations: str, output: str
) -> None:
    """Load network and location CSV files into validated lookup tables."""
    geo_loading.import_geo(spark, locations, networks, output)


@command
def search(
    spark: SparkSession,
    table: str,
    *,
    keywords: str,
    column: str = "text",
    output: str | None = None,
) -> None:
    """Search a column of a Parquet dataset for all occurrences of the keywords listed in a text file."""
    write_or_show(
        find_keywords(
            read_table_or_parquet(spark, table), column, spark.read.text(keywords)
        ),
        output,
    )


@command
def search_words(
    spark: SparkSession,
    table: str,
    *,
    searches: str,
    columns: Sequence[str],
    output: str | None = None,
) -> None:
    """For each line of a text file, find the rows of a Parquet dataset whose columns contain all of its words."""
    write_or_show(
        WordIndex.of(read_table_or_parquet(spark, table), columns).search(
            spark.read.text(searches)
        ),
        output,
    )


@command
def decode_files(
    spark: SparkSession,
    paths: Sequence[str],
    *,
    html: bool = False,
    output: str | None = None,
) -> None:
    """Decode files of unknown encoding into text."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    write_or_show(
        files_df.withColumn("reading", decode_body_column("content", html)).select(
            "path", "reading.*"
        ),
        output,
    )


@command
def filter_groups(
    spark: SparkSession,
    paths: Sequence[str],
    *,
    include: str = "",
    exclude: str = "",
    preferred: str = "",
    output: str | None = None,
) -> None:
    """Filter and sort the members of selector groups in JSON Lines files."""
    groups_df = selectors.parse_selectors(read_lines(spark, paths))
    write_or_show(
        selectors.filter_selectors(groups_df, include, exclude, preferred), output
    )


@command
def clone(
    spark: SparkSession, names: Sequence[str], *, output: str, data: str | None = None
) -> None:
    """Clone tables from a directory or the catalog, including their not-null and unique constraints."""
    clone_tables(spark, data, names, output)


@command
def check_constraints(
    spark: SparkSession, rules: str, *, output: str | None = None
) -> None:
    """List values in catalog tables that violate the unique and foreign key constraints in a TOML or JSON file."""
    config = _load_config(rules)
    constraint_types = {"unique": UniqueKey, "references": Reference}
    constraints = [
        cls(**spec)
        for section, cls in constraint_types.items()
        for spec in config.get(section, [])
    ]
    write_or_show(find_violations(spark, constraints), output)


@command
def employees(spark: SparkSession, rows: int, *, output: str, seed: int = 0) -> None:
    """Add synthetic employee records to a table."""
    populate_employees(spark, output, rows, seed)


@command
def stream(
    spark: SparkSession,
    kind: str,
    *,
    inbox: str,
    folder: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    contracts: str | None = None,
) -> None:
    """Incrementally update transfers, owners, balances or status from a stream of Parquet files."""
    match kind:
        case "transfers":
            job = TransferIngest(spark, folder)
            table = "chain_logs"
        case "balances":
            job = BalanceTracker(spark, folder)
            table = "chain_logs"
        case "owners" if contracts:
            job = OwnerTracker(spark, folder, _load_contracts(contracts))
            table = "token_transfers"
        case "status":
            job = StatusPublisher(spark, folder)
            table = "stakes"
        case _:
            raise SystemExit(
                "the kind must be transfers, balances, status, or owners with --contracts"
            )
    job.start(
        read_parquet_stream(spark, inbox, table, files_per_batch), interval
    ).awaitTermination()


def read_table_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by another command, falling back to plain Parquet files."""
    tables = (
        table
        for table in (StoredTable(spark, path), PartitionedTable(spark, path))
        if table.exists()
    )
    return table.read() if (table := next(tables, None)) else spark.read.parquet(path)


def _load_config(path: str) -> dict | list:
    text = Path(path).read_text(encoding="utf-8")
    return json.loads(text) if path.endswith(".json") else tomllib.loads(text)


def _load_contracts(path: str) -> list[TokenContract]:
    return [TokenContract(**contract) for contract in _load_config(path)["contracts"]]


def _open_ledger(spark: SparkSession, contracts: str, data: str, folder: str) -> Ledger:
    return Ledger(
        spark,
        folder,
        _load_contracts(contracts),
        transfers=read_table(spark, data, "token_transfers"),
        registry=read_table(spark, data, "token_registry"),
        start_position=_load_config(contracts).get("start_position", -1),
    )


def write_or_show(df: DataFrame, output: str | None) -> None:
    """Overwrite the table at ``output`` with ``df``, or show the first rows if no output path is given."""
    if output:
        StoredTable(df.sparkSession, output).replace(df)
    else:
        df.show(truncate=80)


def _add_cli_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options_by_type = {
        Sequence[str]: {"nargs": "+"},
        bool: {"action": "store_true"},
        int: {"type": int},
        int | None: {"type": int},
    }
    options = options_by_type.get(parameter.annotation, {})
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag,
            required=parameter.default is parameter.empty,
            default=parameter.default,
            **options,
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallymill")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="Show the ready-made queries.")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_cli_argument(subparser, parameter)

    args = vars(parser.parse_args(argv))
    name = args.pop("command")
    if name == "list":
        print(
            "\n".join(
                f"{query_name}: {query_fn.__doc__.splitlines()[0]}"
                for query_name, query_fn in discover_queries().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    COMMANDS[name](build_session(f"tallymill {name}"), **args)
