"""Generate synthetic data for related tables while preserving referential integrity."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.invented import Draws
from tallymill.operators.changes import get_max_id
from tallymill.operators.joins import lookup_exploded
from tallymill.operators.ordering import with_global_row_number
from tallymill.plans.synthetic.rows import Overrides, generate_columns, id_range
from tallymill.sources.constraints import is_required
from tallymill.sources.stored_table import StoredTable


def with_random_parents(
    child_df: DataFrame, parent_df: DataFrame, draws: Draws, count: int = 1
) -> DataFrame:
    """Join each child row to ``count`` distinct, equally likely parent rows, or to all of them if there are fewer.

    Parents are numbered in order of their first column, which must be unique, and children sample those numbers.
    """
    numbered_df = with_global_row_number(parent_df, parent_df.columns[:1], "_parent")
    parent_count = numbered_df.count()
    # Consecutive offsets from a random start guarantee distinct parents.
    offsets = F.expr(
        f"explode(slice(sequence(0, {count}), 1, {min(count, parent_count)}))"
    )
    modulus = max(parent_count, 1)
    parent_index = (F.col("_parent") + draws.integer(0, modulus - 1)) % modulus
    assigned_df = child_df.withColumn("_parent", offsets).withColumn(
        "_parent", parent_index
    )
    return lookup_exploded(assigned_df, numbered_df, ["_parent"]).drop("_parent")


@dataclass(frozen=True)
class ForeignKey:
    """A reference to the ``parent`` model.

    ``columns`` maps child columns to parent columns, covering the key and any inherited columns.
    ``where`` is a SQL predicate that selects the eligible parent rows.
    """

    parent: str
    columns: Mapping[str, str]
    where: str = "true"


@dataclass(frozen=True)
class Model:
    """A table to generate ``rows`` synthetic rows for.

    The first column is the id. Rows in ``existing`` are also eligible as parents.

    Use ``draft`` for rows that must be consistent with each other. It receives the parents' new rows by table
    name and returns the ids and any other columns. Those are preserved, and only missing columns are generated.
    """

    name: str
    schema: StructType
    rows: int = 0
    foreign_keys: Sequence[ForeignKey] = ()
    overrides: Overrides = field(default_factory=dict)
    existing: DataFrame | None = None
    draft: Callable[[Mapping[str, DataFrame]], DataFrame] | None = None

    @property
    def id_column(self) -> str:
        return self.schema.names[0]


@dataclass(frozen=True)
class ManyToMany:
    """A junction table (``left_id``, ``right_id``) linking each new ``left`` row to ``per_row`` rows of ``right``."""

    name: str
    left: str
    right: str
    per_row: int = 2
    where: str = "true"


def generate_models(
    spark: SparkSession,
    models: Sequence[Model],
    output_dir: str,
    links: Sequence[ManyToMany] = (),
    *,
    seed: int = 0,
    today: datetime | None = None,
) -> dict[str, DataFrame]:
    """Generate rows for all models in dependency order and write them to ``<output_dir>/<name>``.

    Parents are sampled from both existing and new rows. A required parent table with neither gets one row.
    A nullable self-referencing key stays null unless a draft or an override sets it. Returns the new rows by
    table name. Raises ``ValueError`` for any other dependency cycle and for keys with no eligible parent.
    """
    models_by_name = {model.name: model for model in models}
    dependencies = {
        model.name: {
            key.parent
            for key in model.foreign_keys
            if not _is_nullable_self_reference(model, key)
        }
        for model in models
    }
    referenced_names = {
        name for link in links for name in (link.left, link.right)
    }.union(*dependencies.values())
    if unknown := referenced_names - set(models_by_name):
        raise ValueError(f"unknown models: {sorted(unknown)}")
    sorted_models = [
        models_by_name[name] for name in TopologicalSorter(dependencies).static_order()
    ]

    row_counts = {}
    required_parents = {link.right for link in links if models_by_name[link.left].rows}
    for model in reversed(sorted_models):
        needs_row = model.name in required_parents and (
            model.existing is None or model.existing.isEmpty()
        )
        row_counts[model.name] = model.rows or int(needs_row)
        if row_counts[model.name]:
            required_parents |= dependencies[model.name]

    generated: dict[str, DataFrame] = {}

    def get_eligible_parents(
        name: str, where: str, id_alias: str, *columns: Column
    ) -> DataFrame:
        parent = models_by_name[name]
        df = (
            generated[name]
            if parent.existing is None
            else parent.existing.unionByName(generated[name])
        )
        return df.where(where).select(F.col(parent.id_column).alias(id_alias), *columns)

    for model in sorted_models:
        draws = Draws(seed, model.id_column)[model.name]
        max_id = (
            0 if model.existing is None else get_max_id(model.existing, model.id_column)
        )
        df = (
            model.draft(generated)
            if model.draft
            else id_range(spark, row_counts[model.name], model.id_column, max_id + 1)
        )
        for key_index, key in enumerate(model.foreign_keys):
            missing_columns = [
                column for column in key.columns if column not in df.columns
            ]
            if not missing_columns or _is_nullable_self_reference(model, key):
                df = df.select(
                    "*", *(F.lit(None).alias(column) for column in missing_columns)
                )
                continue
            parent_columns = (
                F.col(source).alias(column) for column, source in key.columns.items()
            )
            parent_df = get_eligible_parents(
                key.parent, key.where, "_id", *parent_columns
            )
            if row_counts[model.name] and parent_df.isEmpty():
                raise ValueError(
                    f"{model.name}: no row of {key.parent} satisfies {key.where!r}"
                )
            df = with_random_parents(df, parent_df, draws[f"parent {key_index}"]).drop(
                "_id"
            )
        df = generate_columns(
            df, model.schema, model.id_column, draws, model.overrides, today
        )
        generated[model.name] = StoredTable(
            spark, f"{output_dir}/{model.name}"
        ).replace(df)

    for link in links:
        left_df = generated[link.left].select(
            F.col(models_by_name[link.left].id_column).alias("left_id")
        )
        right_df = get_eligible_parents(link.right, link.where, "right_id")
        junction_df = with_random_parents(
            left_df, right_df, Draws(seed, "left_id")[link.name], link.per_row
        )
        generated[link.name] = StoredTable(spark, f"{output_dir}/{link.name}").replace(
            junction_df
        )
    return generated


def _is_nullable_self_reference(model: Model, key: ForeignKey) -> bool:
    return key.parent == model.name and not any(
        is_required(model.schema[column]) for column in key.columns
    )
