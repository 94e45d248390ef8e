"""Classify URLs using a small set of host and path rules and a blocklist of any size.

The blocklist is summarised in a size-bounded blocked Bloom filter (Putze, Sanders and Singler, 2007), which is
broadcast. Most pages are ruled out by the filter and never shuffled. Candidate matches are verified by an exact hash
join with the blocklist, so false positives cost time but never change a verdict. Everything runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.bloom import BlockedBloomFilter
from coldtrail.llm.documents import with_result_column, unique_column_name
from coldtrail.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# Query parameters that track the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|ref)(=|\z)"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased text from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host up to ``?``, ``#`` or the end; empty if there is no host."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, default port, ``www.``, fragment, tracking parameters, the host's trailing dot and
    the path's trailing slashes, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        extract_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443|:)?\z", ""
    )
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(
        host != "",
        F.concat_ws("?", F.concat(host, F.rtrim(extract_path(url), F.lit("/"))), query),
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    url_col: str = "url",
    listed_col: str = "url",
    output_col: str = "url_verdict",
    bits_per_url: int = 16,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Add a struct of each URL's ``host``, ``path``, ``canonical_url``, ``rule``, ``listed`` and ``verdict``.

    The longest matching rule takes precedence, with ties broken by the longer host and then in favour of blocking.
    If no rule matches, a URL is blocked when its canonical form matches that of a blocklist entry. URLs that are null
    or lack ``://`` have an empty host and path, never match the blocklist and are allowed. Such blocklist entries
    are ignored.
    """
    blocked_urls = materialize(
        blocklist.select(canonical_url(listed_col).alias("url")).dropna().distinct()
    )
    bloom = BlockedBloomFilter.of(blocked_urls, bits_per_url, max_filter_bytes)
    host_col, path_col, canonical_col, candidate_col, entry_col = temp_cols = [
        unique_column_name(pages, name)
        for name in ("host", "path", "canonical_url", "possible", "entry")
    ]
    df = pages.withColumns(
        {
            host_col: extract_host(url_col),
            path_col: extract_path(url_col),
            canonical_col: canonical_url(url_col),
        }
    )
    df = bloom.probe(df, F.col(canonical_col), candidate_col)
    lookup_df = blocked_urls.toDF(entry_col).hint("shuffle_hash")
    joined_df = df.where(F.col(candidate_col)).join(
        lookup_df, F.col(canonical_col) == F.col(entry_col), "left"
    )
    df = joined_df.union(
        df.where(~F.col(candidate_col)).withColumn(
            entry_col, F.lit(None).cast("string")
        )
    )

    matched_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
        reverse=True,
    )
    outcomes = (
        F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
        for rule in ranked_rules
    )
    matched_rule = F.coalesce(
        *(
            F.when(rule.fits(F.col(host_col), F.col(path_col)), outcome)
            for rule, outcome in zip(ranked_rules, outcomes)
        ),
        matched_rule,
    )
    is_listed = F.col(entry_col).isNotNull()
    result = F.struct(
        F.col(host_col).alias("host"),
        F.col(path_col).alias("path"),
        F.col(canonical_col).alias("canonical_url"),
        matched_rule["name"].alias("rule"),
        is_listed.alias("listed"),
        F.coalesce(
            matched_rule["verdict"], F.when(is_listed, BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
    )
    return with_result_column(df, output_col, result, *temp_cols)


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group_index)
