"""Allow or block URLs by host and path rules, without joining pages to rules.

A rule matches its host and all subdomains when its path is a prefix of the URL's path. Each URL
is expanded into a few candidate rules. The candidates of all pages form the universe of a
:class:`~oddsmith.llm.bloom_cascade.BloomCascade`, which filters each row's candidates down to the
rules that exist. Pages are never shuffled, so host skew has no extra cost.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm.bloom_cascade import BloomCascade
from oddsmith.operators.frames import with_columns, project

# Captures the host after the first "://" (group 1) and the path after the host (group 2).
_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
MAX_RULE_SHAPES = 10_000


def _lower_ascii(expr: str) -> str:
    return f"translate({expr}, '{_LETTERS.upper()}', '{_LETTERS}')"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small list of (verdict, host, path) tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_array))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and ``verdict`` per page.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. The longest matching rule
    takes precedence; ties prefer a block rule, then the longer host. If no rule matches, ``rule``
    is null and the verdict is ``default``. Hosts are compared with A-Z lowercased.

    Edge cases: a null URL, or one without "://", has an empty host and path and matches no rule.
    Each row is classified independently on its full URL, regardless of its id; other columns are
    ignored. A rule with a null path matches every path; one with no host or an unknown verdict is
    ignored. Either input may be empty.
    """
    valid_rules = project(
        rules, "verdict", host=_lower_ascii("host"), path="coalesce(path, '')"
    )
    valid_rules = valid_rules.filter("host != '' AND verdict IN ('allow', 'block')")
    parsed_urls = project(
        pages,
        "page_id",
        host=_lower_ascii(f"regexp_extract(coalesce(url, ''), '{_URL_PATTERN}', 1)"),
        path=f"regexp_extract(coalesce(url, ''), '{_URL_PATTERN}', 2)",
    )
    with_candidates = with_columns(
        parsed_urls, options=_candidate_rules_sql(valid_rules)
    )

    cascade = BloomCascade.build(
        listed=project(valid_rules, key="struct(verdict, host, path)"),
        universe=project(
            with_candidates, key="explode(transform(options, option -> option.key))"
        ),
    )
    matches = F.filter("options", lambda candidate: cascade.contains(candidate["key"]))
    return with_candidates.withColumn("best", F.array_max(matches)["key"]).select(
        "page_id",
        "host",
        "path",
        F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _candidate_rules_sql(rules: DataFrame) -> str:
    """Build SQL for a row's candidate rules, as structs where higher precedence compares greater.

    Candidates are derived from the row's ``host`` and ``path``, only for the shapes (verdict,
    host label count, path length) that occur in ``rules``.
    """
    shapes = project(
        rules, "verdict", labels="size(split(host, '[.]'))", length="length(path)"
    )
    distinct_shapes = shapes.distinct().take(MAX_RULE_SHAPES + 1)
    if len(distinct_shapes) > MAX_RULE_SHAPES:
        raise ValueError(
            f"The rules have over {MAX_RULE_SHAPES} shapes; split the list."
        )
    shapes_sql = ", ".join(
        f"named_struct('verdict', '{verdict}', 'labels', {labels}, 'length', {length})"
        for verdict, labels, length in sorted(distinct_shapes) or [("allow", 0, 0)]
    )
    keys_sql = f"""transform(array({shapes_sql}), shape -> named_struct(
        'verdict', shape.verdict,
        'host', substring_index(host, '.', -shape.labels),
        'path', left(path, shape.length)))"""
    return f"""transform({keys_sql}, key -> named_struct(
        'length', length(key.host) + length(key.path),
        'blocks', key.verdict = 'block',
        'host_length', length(key.host),
        'key', key))"""
