"""Allow or block pages using host and path rules and a URL blocklist of any size.

A blocked Bloom filter of the blocklist rules out almost all pages without a shuffle. Only possible hits are
shuffled to an exact hash join, which removes the false positives. For blocklists of over 16 million URLs, the
filter is hash-partitioned. In that case, only the pages' distinct URLs are filtered and joined first, which
reduces the blocklist to the entries that match.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import with_computed
from tallymill.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from tallymill.llm.rows import packed, text_or_empty, unpack_with_results
from tallymill.operators.joins import lookup
from tallymill.operators.sizing import can_broadcast
from tallymill.sources.scratch import materialize

VERDICTS = ("allow", "block")

# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """Normalise a URL so that URLs for the same page compare equal.

    Removes the scheme, credentials, ``www.``, default ports, fragment, tracking parameters and duplicate or
    trailing slashes. Lowercases the host and sorts the remaining query parameters.
    """
    stripped = F.regexp_replace(
        F.trim(url), r"(?s)#.*|^([A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*@)?", ""
    )
    host = F.regexp_replace(
        F.lower(F.regexp_extract(stripped, "^[^/?]*", 0)), r"^www\.|\.?(:80|:443)?$", ""
    )
    path = F.regexp_replace(
        F.regexp_extract(stripped, "^[^/?]*([^?]*)", 1), "/(?=/|$)", ""
    )
    params = F.split(F.regexp_extract(stripped, r"(?s)\?(.*)", 1), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.array_join(F.sort_array(filtered_params), "&")
    return F.concat(
        host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")
    )


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` to every row of ``pages``.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to allow or block. A rule matches
    its host and all subdomains. The longest matching rule takes precedence, with ties broken alphabetically.
    If no rule matches, a page is blocked when its `canonical_url` equals that of a ``url`` in ``blocklist``.

    A URL that is null or has no ``://`` gets an empty host and path. Null, empty and duplicate blocklist entries
    have no effect, and duplicate pages get the same verdict. Either table may be empty. Other columns pass
    through unless a result column replaces them. ``max_blocks`` limits the size of the broadcast Bloom filter
    and does not affect the result.
    """
    rules = dict(rules or {})
    if unknown_verdicts := set(rules.values()) - set(VERDICTS):
        raise ValueError(f"a rule must allow or block, not {sorted(unknown_verdicts)}")
    blocked_urls = blocklist.select(canonical_url(F.col("url")).alias("canonical_url"))
    blocked_urls = materialize(blocked_urls.distinct(), "listed").where(
        "canonical_url <> ''"
    )
    packed_pages = with_computed(
        packed(pages, url=text_or_empty("url")),
        "canonical_url",
        canonical_url(F.col("url")),
    )
    flagged = _with_listed_flag(packed_pages, blocked_urls, max_blocks)

    host = F.regexp_extract("url", "://([^/?#]*)", 1)
    flagged = flagged.withColumn(
        "host", F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    )
    flagged = flagged.withColumn(
        "path", F.regexp_extract("url", "://[^/?#]*([^?#]*)", 1)
    )
    flagged = flagged.withColumn(
        "rule", _longest_matching_rule(rules, flagged.host, flagged.path)
    )
    block_rules = [rule for rule, verdict in rules.items() if verdict == "block"]
    is_blocked = F.when(flagged.rule.isNull(), flagged.listed).otherwise(
        flagged.rule.isin(block_rules)
    )
    classified = flagged.withColumn(
        "verdict", F.when(is_blocked, "block").otherwise("allow")
    )
    return unpack_with_results(
        classified, "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def _with_listed_flag(
    pages: DataFrame, blocked_urls: DataFrame, max_blocks: int
) -> DataFrame:
    bloom = BlockedBloomFilter.of(
        blocked_urls, "canonical_url", max_blocks=max_blocks, may_split=True
    )
    if bloom.is_split:
        candidate_urls = bloom.possible_hits(
            pages.select("canonical_url").distinct(), "canonical_url"
        )
        blocked_urls = materialize(
            candidate_urls.hint("shuffle_hash").join(blocked_urls, "canonical_url"),
            "hits",
        )
        bloom = BlockedBloomFilter.of(
            blocked_urls, "canonical_url", max_blocks=max_blocks
        )
    lookup_df = blocked_urls.withColumn("listed", F.lit(True))
    lookup_df = lookup_df.hint(
        "broadcast" if can_broadcast(lookup_df) else "shuffle_hash"
    )
    # Repeated fetches of a URL may be identical in every column, so salt the join by input partition ID.
    candidates = bloom.possible_hits(pages, "canonical_url").withColumn(
        "task", F.spark_partition_id()
    )
    verified = lookup(candidates, lookup_df, ["canonical_url"], salt_by="task").drop(
        "task"
    )
    unlisted = bloom.sure_misses(pages, "canonical_url")
    return verified.unionByName(unlisted, allowMissingColumns=True).fillna(
        {"listed": False}
    )


def _longest_matching_rule(
    rules: Mapping[str, str], host: Column, path: Column
) -> Column:
    def match_rule(rule: str) -> Column:
        domain, slash, path_prefix = rule.partition("/")
        host_matches = (host == domain.lower()) | host.endswith(f".{domain.lower()}")
        return F.when(host_matches & path.startswith(slash + path_prefix), rule)

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*map(match_rule, longest_first), F.lit(None).cast("string"))
