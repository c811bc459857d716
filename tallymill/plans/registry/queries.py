"""Predefined queries over ``token_registry`` and its upstream tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import contains_all
from tallymill.operators.changes import update_from, upsert, with_sequential_ids
from tallymill.operators.get_or_create import get_or_create
from tallymill.operators.grouping import last_per_key
from tallymill.operators.joins import lookup
from tallymill.operators.sizing import with_size_stats
from tallymill.plans.ledger.owners import CHAIN_ORDER, REPORT_ORDER, TOKEN_KEY
from tallymill.plans.registry.checking import Reference, UniqueKey, find_violations
from tallymill.plans.registry.cloning import clone_tables
from tallymill.plans.registry.ships import rank_ships, ship_records
from tallymill.session import run_concurrently
from tallymill.sources.catalog import read_table
from tallymill.sources.constraints import enforce_rules
from tallymill.sources.scratch import materialize, new_scratch_path
from tallymill.sources.stored_table import create_scratch_table

MOST_ACTIVE_WALLET = "0x" + "c1" * 20


def ship_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 idle, staked or detecting ships by total reward multiplied by 10."""
    registry = read_table(spark, data_dir, "token_registry")
    return rank_ships(
        registry, statuses=["idle", "staked", "detecting"], factor=10, limit=100
    )


def ship_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each ship as a JSON line in the API response format."""
    records = ship_records(read_table(spark, data_dir, "token_registry"))
    records.select("record").write.text(new_scratch_path(spark, "ship_records"))
    return records


def token_filter_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the predefined text, range, null and array filters in one pass, returning one row per match."""
    owner = F.lower("owner_address")
    name = F.lower("ship_name")
    status = F.col("status")
    reward = F.col("total_reward")
    filters = {
        "owner_equal": owner == MOST_ACTIVE_WALLET,
        "name_prefix": name.startswith("amber"),
        "name_contains": name.contains("drift"),
        "name_pattern": name.rlike(r"(heron|kite) [0-9]+\z"),
        "reward_between": reward.between(50, 100),
        "status_not_in": ~status.isin("idle", "retired"),
        "not_listed": ~status.eqNullSafe("listed"),
        "unowned_or_unpaid": owner.isNull() | (reward == 0),
        "books_contain": contains_all(F.col("books"), F.lit([1, 2])),
        "books_overlap": F.arrays_overlap("books", F.lit([5, 29])),
    }
    matched_filters = F.array(
        *(F.when(condition, label) for label, condition in filters.items())
    )
    return (
        read_table(spark, data_dir, "token_registry")
        .select(
            F.explode(matched_filters).alias("filter_name"), "registry_id", *TOKEN_KEY
        )
        .where("filter_name IS NOT NULL")
    )


def token_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find token ids present in only the transfers or the registry, using EXCEPT, anti join and NOT IN semantics.

    ``except`` lists transferred ids that are not registered, including null. ``no_match`` lists registered
    ids without a transfer. ``not_in`` lists the same ids but, like SQL's NOT IN, returns no rows for a
    contract whose transfers contain a null id.
    """
    transfers = read_table(spark, data_dir, "token_transfers")
    registered = read_table(spark, data_dir, "token_registry").selectExpr(
        *TOKEN_KEY, "true AS registered"
    )
    unmatched_keys = (
        registered.union(transfers.selectExpr(*TOKEN_KEY, "false"))
        .groupBy(*TOKEN_KEY)
        .agg(
            F.bool_and("registered").alias("only_registered"),
            F.bool_or("registered").alias("registered"),
        )
        .where("only_registered OR NOT registered")
    )
    null_id_contracts = (
        transfers.where("token_id IS NULL")
        .selectExpr("contract", "true AS has_null")
        .distinct()
    )
    forms_sql = """
        CASE WHEN NOT registered THEN array('except') WHEN has_null THEN array('no_match')
             ELSE array('no_match', 'not_in') END"""
    flagged_keys = lookup(
        unmatched_keys, with_size_stats(null_id_contracts), ["contract"]
    )
    return flagged_keys.selectExpr(f"explode({forms_sql}) AS form", *TOKEN_KEY)


def token_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union registry rows, reports and one literal row by column name, and add a null ``note`` column."""
    registry = read_table(spark, data_dir, "token_registry").selectExpr(
        "'registry' AS origin", *TOKEN_KEY, "owner_address AS owner", "status"
    )
    reports = read_table(spark, data_dir, "token_reports").selectExpr(
        "'report' AS origin", *TOKEN_KEY, "owner_of AS owner", "fetched_at"
    )
    manual_row = spark.sql(
        "SELECT 'manual' AS origin, 111L AS token_id, 'fff' AS owner"
    )
    unioned = registry.unionByName(reports, allowMissingColumns=True)
    unioned = unioned.unionByName(manual_row, allowMissingColumns=True)
    return unioned.withColumn("note", F.lit(None).cast("string"))


def token_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each token's latest reported owner into the stored registry.

    Registry rows are deduplicated by token, keeping the row with the highest ``registry_id``.
    """
    registry = create_scratch_table(
        spark, "registry", read_table(spark, data_dir, "token_registry")
    )
    deduplicated = last_per_key(registry.read(), TOKEN_KEY, ["registry_id"])
    reports = read_table(spark, data_dir, "token_reports")
    changes = reports.selectExpr(*TOKEN_KEY, "owner_of AS owner_address", *REPORT_ORDER)
    merged = materialize(
        upsert(deduplicated, changes, TOKEN_KEY, REPORT_ORDER, action="action"),
        "merged",
    )
    inserted = with_sequential_ids(
        merged.where("action = 'inserted'"), registry.read(), "registry_id", TOKEN_KEY
    )
    check_unique = partial(enforce_rules, schema=deduplicated.schema, keys=[TOKEN_KEY])
    registry.replace(
        merged.where("action <> 'inserted'").unionByName(inserted).drop("action"),
        check=check_unique,
    )
    return merged.select(
        *TOKEN_KEY, "owner_address", "ship_name", "status", "total_reward", "action"
    )


def token_owner_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each owner to the latest transfer's receiver, comparing join and correlated update semantics.

    For unmatched rows, the join update keeps the existing owner and the correlated update sets it to null.
    """
    registry = read_table(spark, data_dir, "token_registry")
    transfers = read_table(spark, data_dir, "token_transfers")
    latest_receiver = F.max_by("to_address", F.struct(*CHAIN_ORDER)).alias(
        "owner_address"
    )
    changes = materialize(
        transfers.groupBy(*TOKEN_KEY).agg(latest_receiver), "receivers"
    )

    joined = update_from(registry, changes, TOKEN_KEY, matched="matched")
    correlated = update_from(registry, changes, TOKEN_KEY, clear_unmatched=True)
    _, stored_correlated = run_concurrently(
        spark,
        lambda: create_scratch_table(spark, "joined").replace(joined.drop("matched")),
        lambda: create_scratch_table(spark, "correlated").replace(correlated),
    )
    correlated_owners = stored_correlated.selectExpr(
        "registry_id", "owner_address AS owner_correlated"
    )
    joined_owners = joined.selectExpr(
        "registry_id", "matched", "owner_address AS owner_joined"
    )
    return joined_owners.join(correlated_owners, "registry_id")


def token_get_or_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each transfer to a registry row by token key, falling back to its receiver, and create missing tokens."""
    registry = create_scratch_table(
        spark, "registry", read_table(spark, data_dir, "token_registry")
    )
    transfers = read_table(spark, data_dir, "token_transfers")
    resolution = get_or_create(
        registry.read().withColumn("owner_address", F.lower("owner_address")),
        transfers.selectExpr(
            "transfer_id", *TOKEN_KEY, "lower(to_address) AS owner_address"
        ),
        id_column="registry_id",
        request_id="transfer_id",
        unique_keys=[TOKEN_KEY],
        fields=["contract", "owner_address"],
    )
    registry.append(resolution.created)
    return resolution.outcomes


def table_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone the registry, transfer and stake tables with their constraints, and describe the cloned columns."""
    table_names = ["token_registry", "token_transfers", "stakes"]
    return clone_tables(spark, data_dir, table_names, new_scratch_path(spark, "copies"))


def catalog_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all unique and foreign key violations in the token, stake and network tables."""
    # Register the temp views in a separate session so they cannot shadow or replace the caller's views.
    session = spark.newSession()
    for table_name in (
        "token_registry",
        "token_transfers",
        "stakes",
        "geo_networks",
        "geo_locations",
    ):
        read_table(session, data_dir, table_name).createTempView(table_name)
    constraints = [
        UniqueKey("registry_key", "token_registry", TOKEN_KEY),
        UniqueKey(
            "transfer_key",
            "token_transfers",
            ["contract", "transaction_hash", "log_index"],
        ),
        Reference(
            "transfer_token", "token_transfers", TOKEN_KEY, "token_registry", TOKEN_KEY
        ),
        Reference(
            "stake_ship",
            "stakes",
            ["ship_id"],
            "token_registry",
            ["token_id"],
            "contract = 'ship'",
        ),
        Reference(
            "network_location",
            "geo_networks",
            ["geoname_id"],
            "geo_locations",
            ["geoname_id"],
        ),
        Reference(
            "network_registered",
            "geo_networks",
            ["registered_country_geoname_id"],
            "geo_locations",
            ["geoname_id"],
        ),
    ]
    return create_scratch_table(spark, "violations").replace(
        find_violations(session, constraints)
    )
