"""Predefined synthetic data generators whose row counts, value domains and parent rows come from the stored tables."""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.invented import NAME_NOUNS, Draws
from tallymill.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from tallymill.operators.changes import get_max_id
from tallymill.plans.ledger.events import ZERO_ADDRESS
from tallymill.plans.ledger.metadata import SHIP_CONTRACT
from tallymill.plans.ledger.owners import TOKEN_KEY
from tallymill.plans.registry.queries import MOST_ACTIVE_WALLET
from tallymill.plans.registry.ships import build_ship_lookup
from tallymill.plans.stakes.listings import join_ships
from tallymill.plans.stakes.status import CLASS_ORDER, TRIAL_HOURS, TRIAL_START_HOURS
from tallymill.plans.synthetic.grids import extend_grid
from tallymill.plans.synthetic.histories import (
    generate_transfer_histories,
    generate_new_tokens,
)
from tallymill.plans.synthetic.related import (
    ForeignKey,
    ManyToMany,
    Model,
    generate_models,
    with_random_parents,
)
from tallymill.plans.synthetic.rows import (
    generate_columns,
    populate_employees,
    id_range,
)
from tallymill.sources.catalog import TABLES, read_table
from tallymill.sources.constraints import ConstrainedTable, with_constraints
from tallymill.sources.scratch import new_scratch_path
from tallymill.sources.stored_table import create_scratch_table

SEED = 42
REFERENCE_DATE = datetime(2024, 5, 1, tzinfo=UTC)

ACCOUNT_SCHEMA = """
    id bigint NOT NULL, email string NOT NULL, username string NOT NULL, phone string NOT NULL,
    quantity int NOT NULL, price decimal(4,2) NOT NULL, ratio double NOT NULL, enabled boolean NOT NULL,
    status string, start_at timestamp NOT NULL, end_at timestamp NOT NULL, attrs string NOT NULL,
    books array<int> NOT NULL, nickname string
"""
HISTORY_SCHEMA = """
    transfer_id bigint NOT NULL, contract string NOT NULL, token_id bigint NOT NULL, block_number bigint NOT NULL,
    from_address string NOT NULL, to_address string NOT NULL, previous_id bigint, replaced_by_id bigint
"""


def employee_bulk_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new employee table with ten synthetic employees per customer, each with a unique phone number."""
    employee_count = 10 * read_table(spark, data_dir, "customer").count()
    return populate_employees(
        spark, new_scratch_path(spark, "employees"), employee_count, SEED
    )


def schema_rows_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and store one account per registry row, with a status sampled from the registry's distinct statuses."""
    registry = read_table(spark, data_dir, "token_registry")
    schema = with_constraints(
        StructType.fromDDL(ACCOUNT_SCHEMA), unique=["id", "email", "username", "phone"]
    )
    base_df = id_range(spark, registry.count())
    rng = Draws(SEED, "id")
    statuses = registry.select("status").dropna()
    if not statuses.isEmpty():
        base_df = with_random_parents(base_df, statuses.distinct(), rng["status"])
    accounts = generate_columns(
        base_df, schema, "id", rng, overrides={"attrs": "{}"}, today=REFERENCE_DATE
    )
    return ConstrainedTable(spark, new_scratch_path(spark, "accounts"), schema).insert(
        accounts
    )


def related_rows_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and store four warnings per stake, each referencing a random stake and copying its ship's attributes."""
    stakes = read_table(spark, data_dir, "stakes").select(
        "stake_id", "ship_id", "round_no"
    )
    ships = build_ship_lookup(read_table(spark, data_dir, "token_registry"))
    parents = join_ships(
        stakes, ships.select("ship_id", "owner_address", "ship_name"), "inner"
    )
    ids = id_range(spark, 4 * parents.count(), "warning_id")
    warnings = with_random_parents(ids, parents, Draws(SEED, "warning_id"))
    return create_scratch_table(spark, "warnings").replace(warnings)


def hourly_grid_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each user's hourly series with synthetic values from their last event up to 1 February 2024."""
    events = read_table(spark, data_dir, "events")
    now = datetime(2024, 2, 1, tzinfo=UTC)
    return extend_grid(
        create_scratch_table(spark, "grid"),
        events,
        "user_id",
        "ts",
        now,
        step="hour",
        seed=SEED,
    )


def transfer_history_generate(
    spark: SparkSession, data_dir: str, seed: int = SEED, per_token: int = 4
) -> DataFrame:
    """Generate one new token per registry row and store its history of transfers between existing owners."""
    registry = read_table(spark, data_dir, "token_registry")
    wallets = registry.select(F.lower("owner_address").alias("wallet")).where(
        F.col("wallet") != ZERO_ADDRESS
    )
    if wallets.isEmpty():
        wallets = spark.range(1).select(F.lit(MOST_ACTIVE_WALLET))
    histories = generate_transfer_histories(
        generate_new_tokens(registry), wallets, per_token=per_token, seed=seed
    )
    self_references = [
        ForeignKey("transfers", {column: "transfer_id"})
        for column in ("previous_id", "replaced_by_id")
    ]
    model = Model(
        "transfers",
        StructType.fromDDL(HISTORY_SCHEMA),
        foreign_keys=self_references,
        draft=lambda _: histories,
    )
    return generate_models(
        spark, [model], new_scratch_path(spark, "histories"), seed=seed
    )[model.name]


def model_graph_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double the registry and stakes with referentially consistent synthetic rows, and add transfers for new tokens.

    Each new token is minted once and reaches its owner in three transfers after the last stored block. New
    stakes belong to new rounds, reference an existing or new ship, inherit its class, and are each linked to
    two escort ships. Returns each generated row as a JSON ``record`` with its ids.
    """

    def build_model(
        name: str, *foreign_keys: ForeignKey, draft: Callable | None = None, **overrides
    ) -> Model:
        existing_df = read_table(spark, data_dir, name)
        schema = with_constraints(
            existing_df.schema, TABLES[name].required, TABLES[name].unique
        )
        return Model(
            name,
            schema,
            0 if draft else existing_df.count(),
            foreign_keys,
            overrides,
            existing_df,
            draft,
        )

    def generate_transfers(generated_tables: Mapping[str, DataFrame]) -> DataFrame:
        existing_transfers = read_table(spark, data_dir, "token_transfers")
        new_tokens = generated_tables["token_registry"]
        return generate_transfer_histories(
            new_tokens.select(*TOKEN_KEY, "owner_address"),
            new_tokens.select("owner_address"),
            per_token=3,
            seed=SEED,
            first_id=get_max_id(existing_transfers, "transfer_id") + 1,
            first_block=get_max_id(existing_transfers, "block_number") + 1,
        )

    def hash_to_hex(column: Column, digits: int) -> Column:
        return F.concat(
            F.lit("0x"), F.substring(F.sha2(column.cast("string"), 256), 1, digits)
        )

    registry = read_table(spark, data_dir, "token_registry")
    is_ship = f"contract = '{SHIP_CONTRACT}'"
    id_offset = get_max_id(registry, "token_id") - get_max_id(registry, "registry_id")
    tokens = build_model(
        "token_registry",
        contract=SHIP_CONTRACT,
        token_id=F.col("registry_id") + id_offset,
        owner_address=lambda rng: hash_to_hex(rng.integer(1, 1000), 40),
        ship_class=lambda rng: rng.choice(CLASS_ORDER),
        ship_name=Draws.city,
        status="idle",
    )
    transfers = build_model(
        "token_transfers",
        ForeignKey(tokens.name, {name: name for name in TOKEN_KEY}),
        draft=generate_transfers,
        transaction_hash=hash_to_hex(F.col("transfer_id"), 64),
        event_name="Transfer",
    )
    # One new round per day, starting the day after the last stored round ended. Out-of-range values are ignored.
    existing_stakes = read_table(spark, data_dir, "stakes")
    last_round = get_max_id(
        existing_stakes.where(existing_stakes.round_no < 2**30), "round_no"
    )
    last_end = max(
        get_max_id(existing_stakes.where(existing_stakes.end_time < 2**32), "end_time"),
        int(REFERENCE_DATE.timestamp()),
    )
    days_ahead = Draws(SEED, "stake_id")["round"].integer(1, 240)
    start_time = (
        last_end // SECONDS_PER_DAY + days_ahead
    ) * SECONDS_PER_DAY + TRIAL_START_HOURS[0] * SECONDS_PER_HOUR
    stakes = build_model(
        "stakes",
        ForeignKey(
            tokens.name,
            {"ship_id": "token_id", "class_field": "ship_class"},
            where=is_ship,
        ),
        round_no=last_round + days_ahead,
        start_time=start_time,
        end_time=start_time + TRIAL_HOURS * SECONDS_PER_HOUR,
        stake_name=lambda rng: rng.choice(NAME_NOUNS),
        chain_id=lambda rng: rng.integer(0, 1),
    )
    escorts = ManyToMany(
        "stake_escorts", stakes.name, tokens.name, per_row=2, where=is_ship
    )
    tables = generate_models(
        spark,
        [tokens, transfers, stakes],
        new_scratch_path(spark, "models"),
        [escorts],
        seed=SEED,
        today=REFERENCE_DATE,
    )

    def to_json_records(name: str, df: DataFrame) -> DataFrame:
        linked_id = (
            F.col("right_id") if name == escorts.name else F.lit(None).cast("long")
        )
        return df.select(
            F.lit(name).alias("table_name"),
            F.col(df.columns[0]).alias("row_id"),
            linked_id.alias("linked_id"),
            F.to_json(F.struct("*")).alias("record"),
        )

    return reduce(
        DataFrame.unionByName,
        (to_json_records(name, df) for name, df in tables.items()),
    )
