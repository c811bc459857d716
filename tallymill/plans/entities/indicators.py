"""Indicator pipeline: load company files, then enrich and score them in resumable stages."""

import hashlib
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.relations import RelationProfile, with_relation_values
from tallymill.operators.reports import Figures, observed, value_counts
from tallymill.operators.scoring import (
    ScoreProfile,
    approximate_rank_scores,
    quantile_scores,
    rank_scores,
)
from tallymill.plans.entities.load import PARQUET_OPTIONS, load_companies
from tallymill.sources.catalog import COMPANY_SCHEMA
from tallymill.sources.literals import create_literal_df
from tallymill.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)

STAGE_PARAMETERS = {
    "relations": RelationProfile,
    "rank_scores": ScoreProfile,
    "approximate_rank_scores": ScoreProfile,
    "quantile_scores": ScoreProfile,
}
LOAD_STAGE = "load"


@dataclass(frozen=True)
class Stage:
    """A pipeline stage that adds columns to the company table. Its output is saved under ``name``."""

    name: str
    kind: str
    parameters: RelationProfile | ScoreProfile

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z][\w-]*", self.name):
            raise ValueError(f"a stage name must be a plain word, not {self.name!r}")
        if not isinstance(self.parameters, STAGE_PARAMETERS.get(self.kind, ())):
            raise ValueError(
                f"{self.name}: these are not the parameters of a {self.kind!r} stage"
            )

    @classmethod
    def from_dict(cls, config: Mapping) -> "Stage":
        parameters = dict(config)
        name = parameters.pop("name", "")
        kind = parameters.pop("kind", None)
        if kind not in STAGE_PARAMETERS:
            raise ValueError(
                f"{name}: kind must be one of {sorted(STAGE_PARAMETERS)}, not {kind!r}"
            )
        return cls(name, kind, STAGE_PARAMETERS[kind].from_dict(parameters))

    def apply(self, companies: DataFrame, row_key: str) -> DataFrame:
        match self.kind:
            case "relations":
                return with_relation_values(companies, self.parameters, row_key)
            case "quantile_scores":
                return quantile_scores(companies, self.parameters, row_key)
            case "approximate_rank_scores":
                return approximate_rank_scores(companies, self.parameters)
            case _:
                return rank_scores(companies, self.parameters)

    def figures(self) -> Figures:
        """Return the stage's metrics: the non-null count of each output column and the row count per score."""
        metrics = {f"{name} filled": F.count(name) for name in self.parameters.outputs}
        for rule in (
            self.parameters.rules if isinstance(self.parameters, ScoreProfile) else []
        ):
            metrics |= value_counts(rule.output, rule.labels)
        return metrics


@dataclass(frozen=True)
class IndicatorProfile:
    """Pipeline configuration: the company files and exit lists to load, and the stages to run on them."""

    paths: Sequence[str]
    exit_paths: Sequence[str] = ()
    stages: Sequence[Stage] = ()

    def __post_init__(self):
        if (
            not self.paths
            or isinstance(self.paths, str)
            or isinstance(self.exit_paths, str)
        ):
            raise ValueError("paths must be a non-empty list, and exit_paths a list")
        stage_names = [LOAD_STAGE, *(stage.name for stage in self.stages)]
        if len(set(stage_names)) < len(stage_names):
            raise ValueError(
                f"stage names must differ from each other and from {LOAD_STAGE!r}"
            )

    @classmethod
    def from_dict(cls, config: Mapping) -> "IndicatorProfile":
        try:
            return cls(
                **{
                    **config,
                    "stages": tuple(map(Stage.from_dict, config.get("stages", ()))),
                }
            )
        except TypeError as error:
            raise ValueError(f"invalid indicator profile: {error}") from error

    def check(self, spark: SparkSession) -> None:
        """Validate each stage against its input schema, so a misspelt column fails before hours of loading."""
        schema_df = create_literal_df(
            spark, [], f"row_index bigint, file_name string, {COMPANY_SCHEMA}"
        )
        for stage in self.stages:
            stage.parameters.check(schema_df)
            schema_df = schema_df.withColumns(
                {name: F.lit(0) for name in stage.parameters.outputs}
            )


def run_indicators(
    spark: SparkSession, profile: IndicatorProfile, output: str
) -> DataFrame:
    """Run the profile's stages and return the output of the last one.

    Each stage is saved as ``<output>/<stage>/<fingerprint>/companies``, where the fingerprint covers the input
    files and all parameters up to that stage. Stages whose output already exists are skipped, so an interrupted
    job resumes, and a change reruns only the affected stages.
    """
    profile.check(spark)
    fingerprint = _compute_fingerprint(
        _digest_file_metadata(spark, profile.paths),
        _digest_file_metadata(spark, profile.exit_paths),
    )
    load_dir = f"{output}/{LOAD_STAGE}/{fingerprint}"
    table = StoredTable(spark, f"{load_dir}/companies")
    if not table.exists():
        load_companies(spark, profile.paths, profile.exit_paths, load_dir)

    for stage in profile.stages:
        fingerprint = _compute_fingerprint(fingerprint, stage)
        input_table = table
        table = StoredTable(spark, f"{output}/{stage.name}/{fingerprint}/companies")
        if table.exists():
            logger.info("stage %s is already done: %s", stage.name, table.note())
        else:
            save_stage(input_table.read(), stage, "row_index", table)
    return table.read()


def save_stage(
    companies: DataFrame, stage: Stage, row_key: str, table: StoredTable
) -> DataFrame:
    """Apply the stage to ``companies`` and save the result, failing if the row count changes.

    The stage's metrics are collected during the write and stored as the table's note.
    """
    expected_count = companies.count()
    observed_df, get_metrics = observed(
        stage.apply(companies, row_key), stage.figures()
    )

    def get_validated_metrics() -> dict:
        if (metrics := get_metrics())["rows"] != expected_count:
            raise RuntimeError(
                f"stage {stage.name} turned {expected_count} rows into {metrics['rows']}"
            )
        logger.info("stage %s: %s", stage.name, metrics)
        return metrics

    return table.replace(
        observed_df, note=get_validated_metrics, options=PARQUET_OPTIONS
    )


def _digest_file_metadata(spark: SparkSession, paths: Sequence[str]) -> tuple:
    """Return a digest of the files' paths, sizes and modification times without reading their contents."""
    if not paths:
        return ()
    files = spark.read.load(
        [str(path) for path in paths], "binaryFile", recursiveFileLookup=True
    )
    return tuple(
        files.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )


def _compute_fingerprint(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]
