"""Find redundant domain rules: those already covered by another rule in the same list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import with_computed
from tallymill.functions.text import strip
from tallymill.operators.joins import lookup, lookup_exploded
from tallymill.operators.keywords import find_keywords
from tallymill.sources.lines import read_lines
from tallymill.sources.scratch import materialize

_RULE_KEY = ["file_name", "pattern", "host"]


def read_public_suffixes(spark: SparkSession, path: str) -> DataFrame:
    """Read a file in Public Suffix List format (one suffix per line), skipping blank lines and ``//`` comments."""
    suffixes = spark.read.text(path).select(strip(F.col("value")).alias("suffix"))
    return suffixes.where("suffix <> '' AND NOT startswith(suffix, '//')")


def check_rule_lists(
    spark: SparkSession, paths: Sequence[str], suffixes: DataFrame
) -> DataFrame:
    """Run `find_redundant_rules` on YAML rule files, using line numbers as IDs."""
    return find_redundant_rules(parse_rules(read_lines(spark, paths)), suffixes)


def parse_rules(lines: DataFrame) -> DataFrame:
    """Parse list entries of the form ``- DOMAIN...,host``, optionally quoted, into ``pattern`` and ``host``."""
    entry = strip(F.regexp_extract("line_text", "(?s)^ *+- (.*)", 1))
    fields = F.split(F.regexp_replace(entry, r"""(?s)^(['"])(.*)\1\z""", "$2"), ",")
    return (
        with_computed(lines, "fields", fields)
        .where("array_size(fields) = 2 AND startswith(fields[0], 'DOMAIN')")
        .select(
            "line_id",
            "file_name",
            F.upper(strip(F.get("fields", 0))).alias("pattern"),
            strip(F.get("fields", 1)).alias("host"),
        )
    )


def find_redundant_rules(rules: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return each rule covered by a different rule in the same file, along with the earliest covering rule.

    A DOMAIN-KEYWORD rule covers every host that contains its keyword. A DOMAIN-SUFFIX rule covers its own
    host and any subdomains with the same registered domain, as determined by the public ``suffixes``. To avoid
    a pairwise comparison, each host generates the few candidate rules that would cover it, and those are
    equi-joined to the actual rules.
    """
    rules = materialize(rules, "rules")
    distinct_rules = rules.groupBy(*_RULE_KEY).agg(F.min("line_id").alias("line_id"))
    hosts = rules.select("file_name", "host").distinct()
    candidates = _explode_host_suffixes(hosts, suffixes).unionByName(
        _match_host_keywords(hosts, rules)
    )
    covering_rules = distinct_rules.selectExpr(
        "file_name",
        "pattern",
        "host AS text",
        "struct(line_id, pattern, host) AS container",
    )
    matches = lookup_exploded(
        candidates, covering_rules, ["file_name", "pattern", "text"]
    )

    # The earliest covering rule may be the rule itself, so keep the second earliest as well.
    earliest_two = F.slice(F.sort_array(F.collect_set("container")), 1, 2).alias(
        "earliest"
    )
    first_other_rule = F.expr(
        "get(filter(earliest, found -> found.pattern <> pattern OR found.host <> host), 0)"
    )
    matches_by_host = matches.groupBy("file_name", "host").agg(earliest_two)
    return (
        lookup(
            rules, matches_by_host, ["file_name", "host"], "inner", salt_by="line_id"
        )
        .transform(with_computed, "container", first_other_rule)
        .where("container IS NOT NULL")
        .selectExpr(
            "line_id",
            *_RULE_KEY,
            *(
                f"container.{name} AS container_{name}"
                for name in ("line_id", "pattern", "host")
            ),
        )
    )


def _explode_host_suffixes(hosts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Explode each host into its suffixes, from the registered domain (public suffix plus one label) to the full host."""
    label_count_sql = "array_size(split(host, '[.]'))"
    host_suffix = F.expr("substring_index(host, '.', -labels)")
    host_suffixes = hosts.selectExpr(
        "*", f"explode(sequence(1, {label_count_sql})) AS labels"
    ).withColumn("suffix", host_suffix)
    # A wildcard ("*.name") adds one label to the public suffix. An exception ("!name") removes one and takes precedence.
    suffix_rules = suffixes.toDF("entry").selectExpr(
        "regexp_replace(entry, '^([*][.]|!)', '') AS suffix",
        "CASE left(entry, 1) WHEN '*' THEN 1 WHEN '!' THEN -1 ELSE 0 END AS more",
    )
    public_label_count = F.expr(
        "coalesce(max(labels + more) FILTER (WHERE more < 0), max(labels + more))"
    )
    return (
        lookup_exploded(host_suffixes, suffix_rules, ["suffix"])
        .groupBy("file_name", "host")
        .agg((public_label_count + 1).alias("registered"))
        .where("try_element_at(split(host, '[.]'), -registered) <> ''")
        .selectExpr(
            "file_name",
            "host",
            f"explode(sequence(registered, {label_count_sql})) AS labels",
        )
        .select(
            "file_name",
            "host",
            F.lit("DOMAIN-SUFFIX").alias("pattern"),
            host_suffix.alias("text"),
        )
    )


def _match_host_keywords(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each host against the keywords from all files. The empty keyword matches every host."""
    keywords = rules.where("pattern = 'DOMAIN-KEYWORD'").select("host")
    matches = find_keywords(
        hosts.selectExpr("*", "host AS text"), "text", keywords
    ).drop("start_index")
    all_matches = matches.unionByName(hosts.withColumn("keyword", F.lit("")))
    return all_matches.selectExpr(
        "file_name", "host", "'DOMAIN-KEYWORD' AS pattern", "keyword AS text"
    )
