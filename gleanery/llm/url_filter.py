"""URL allowlist and blocklist filtering that scales to any number of host and path rules.

A rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host or any subdomain whose path starts
with the rule's path. Instead of testing every rule against every URL, each URL is expanded into the lookup expressions
that a matching rule could equal: ``a.example.com/en/x`` becomes ``example.com/en/``, ``com/`` and so on. These are
joined to the rules on a SHA-256 prefix. The few candidates are verified against the full digest, and the longest
matching rule wins.

Host suffixes and path prefixes are generated only at lengths that occur in the rules. This bounds the number of
expressions regardless of URL length, and URLs that are identical up to those lengths are evaluated only once.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    flatten,
    left,
    lit,
    max_by,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from gleanery.functions.text import ascii_lower
from gleanery.llm.corpus import sanitize_text
from gleanery.llm.url_forms import (
    canonical_host,
    canonical_parts,
    canonical_path,
    raw_parts,
)
from gleanery.operators.joins import join_dimension, semi_join_ids
from gleanery.scratch import materialize

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4


class _RuleLengths(NamedTuple):
    """Distinct rule lengths. The lists stay small because ``n`` lengths require ``n * n / 2`` characters of rules."""

    host_labels: list[int]
    folder_lengths: list[int]
    other_lengths: list[int]


def create_rule_table(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Apply :func:`parse_rules` to a small in-memory collection of lines."""
    return parse_rules(
        spark.range(1).select(
            explode(lit(list(lines)).cast("array<string>")).alias("line")
        )
    )


def parse_rules(lines_df: DataFrame) -> DataFrame:
    """Rules from a ``line`` such as ``block example.com/de/``. Blank lines and those that start with # are skipped."""
    groups = {"verdict": 1, "host": 2, "path": 3}
    fields = (
        regexp_extract("line", r"(\S+)\s*([^/\s]*)(\S*)", group).alias(name)
        for name, group in groups.items()
    )
    return lines_df.where(col("line").rlike(r"^\s*[^#\s]")).select(*fields)


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
    canonical: bool = False,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, along with the winning ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and the path continues
    to a ``?`` or ``#``. Both are empty if the URL is null, empty or has no ``://``. If no rule matches, ``rule`` is
    null and the verdict is ``default``. Ties between rules of equal length go to a block rule, then to the longer host.

    Without canonicalization, ``http://me@example.com.:80/x/../%64e/`` bypasses a rule for ``example.com/de/``. With
    ``canonical``, both URLs and rules are first normalized by :mod:`~gleanery.llm.url_forms`, and the output contains
    the canonical forms.

    URLs are never truncated, duplicate rows are preserved, and empty input produces empty output. Other columns pass
    through unless they share a name with one of the four output columns, which overwrite them. Rules without a host or
    verdict are ignored, a null rule path matches every path, and rules are deduplicated. ``prefix_bytes`` affects only
    performance.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"default must be {ALLOW} or {BLOCK}, and prefix_bytes between 1 and 7"
        )
    rules_df = materialize(
        _add_hash_columns(
            _normalize_rules(rules_df, canonical), col("rule"), prefix_bytes
        )
    )
    rule_lengths = _collect_rule_lengths(rules_df)
    url = sanitize_text("url")
    host, path = canonical_parts(url) if canonical else raw_parts(url)
    join_keys = {
        "host_end": substring_index(
            "host", ".", -max(rule_lengths.host_labels, default=0)
        ),
        "path_start": substring(
            "path",
            1,
            max(rule_lengths.folder_lengths + rule_lengths.other_lengths, default=0),
        ),
    }
    parsed_df = pages_df.select(
        struct("*").alias("row"), host.alias("host"), path.alias("path")
    ).withColumns(join_keys)

    expressions_df = (
        parsed_df.select(*join_keys)
        .distinct()
        .withColumn("expression", explode(_build_lookup_expressions(rule_lengths)))
    )
    candidates_df = semi_join_ids(
        _add_hash_columns(expressions_df, col("expression"), prefix_bytes),
        rules_df,
        "prefix",
    )
    matches_df = join_dimension(
        candidates_df, rules_df.drop("prefix"), "digest", "inner"
    )
    precedence = struct(F.length("rule"), col("verdict") == BLOCK, F.length("host"))
    best_match_df = matches_df.groupBy(*join_keys).agg(
        max_by(struct("rule", "verdict"), precedence).alias("winner")
    )

    classified_df = join_dimension(parsed_df, best_match_df, list(join_keys))
    row = col("row")
    output_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("winner.rule"),
    }
    for name, value in {
        **output_columns,
        "verdict": coalesce("winner.verdict", lit(default)),
    }.items():
        row = row.withField(name, value)
    return classified_df.select(row.alias("row")).select("row.*")


def _normalize_rules(rules_df: DataFrame, canonical: bool) -> DataFrame:
    complete_df = rules_df.where((col("host") != "") & col("verdict").isNotNull())
    host = ascii_lower(sanitize_text("host"))
    path = sanitize_text("path")
    if canonical:
        # Leave malformed rules unchanged so that validation rejects them later.
        is_matchable = _is_matchable(host, path)
        host = when(is_matchable, canonical_host(host)).otherwise(host)
        path = when(is_matchable, canonical_path(path)).otherwise(path)
    distinct_df = complete_df.select(
        host.alias("host"), path.alias("path"), "verdict"
    ).distinct()
    return distinct_df.withColumn("rule", concat("host", "path"))


def _is_matchable(host: Column, path: Column) -> Column:
    return host.rlike(r"^[^/?#]+\z") & path.rlike(r"^(/[^?#]*)?\z")


def _collect_rule_lengths(rules_df: DataFrame) -> _RuleLengths:
    """Collect distinct host label counts and path lengths. Raise if a rule cannot match or has an unknown verdict."""
    is_directory = col("path").endswith("/")
    length = F.length("path")
    is_matchable = _is_matchable(col("host"), col("path"))
    *length_sets, invalid_rule = rules_df.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(when(is_directory, length)),
        collect_set(when(~is_directory, length)),
        F.min(
            when(
                ~(is_matchable & col("verdict").isin(ALLOW, BLOCK)),
                concat_ws(" ", "verdict", "host", "path"),
            )
        ),
    ).first()
    if invalid_rule is not None:
        raise ValueError(f"not a rule: {invalid_rule!r}")
    return _RuleLengths(*map(sorted, length_sets))


def _build_lookup_expressions(rule_lengths: _RuleLengths) -> Column:
    """Concatenate each suffix of ``host_end`` with each prefix of ``path_start``, at the lengths used by the rules."""

    def path_prefixes(lengths: list[int]) -> Column:
        return transform(
            lit(lengths).cast("array<int>"), lambda length: left("path_start", length)
        )

    def host_suffix(num_labels: Column) -> Column:
        return call_function("substring_index", "host_end", lit("."), -num_labels)

    hosts = array_distinct(
        transform(lit(rule_lengths.host_labels).cast("array<int>"), host_suffix)
    )
    directories = F.filter(
        path_prefixes(rule_lengths.folder_lengths), lambda prefix: prefix.endswith("/")
    )
    paths = array_union(directories, path_prefixes(rule_lengths.other_lengths))
    return flatten(
        transform(hosts, lambda host: transform(paths, lambda path: concat(host, path)))
    )


def _add_hash_columns(
    df: DataFrame, expression: Column, prefix_bytes: int
) -> DataFrame:
    prefix = conv(substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("bigint")
    return df.withColumn("digest", sha2(expression, 256)).withColumn("prefix", prefix)
