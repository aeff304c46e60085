"""Allow or block URLs by host and path rules, using only built-in Spark functions.

Reversing the labels of ``www.example.com`` gives ``com.example.www.``, making a domain a prefix of
all its subdomains. One range join matches each URL to the domains that have rules, and a second
matches it to those domains' rules by path prefix. This scales to millions of rules.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    when,
)

from dayvane.llm.prefix_join import join_matching_prefixes
from dayvane.sources.scratch import releasing_shuffles

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(verdict, host, path)`` tuples."""
    rules_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    rows = spark.range(1, numPartitions=1).select(explode(rules_array).alias("rule"))
    return rows.selectExpr("rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    The host follows the first ``://`` in ``url`` and is ASCII-lowercased. The path follows the
    host, up to any query or fragment. A rule (``verdict``, ``host``, ``path``) matches its host and
    all subdomains when its path is a prefix of the URL's. The longest rule applies, with ties going
    to the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Duplicate
    rows and null ids are evaluated normally, long URLs are not truncated, and other columns are
    ignored. Rules without a host are ignored, and rules without a path match all paths. Duplicate
    rules block unless all of them are ``allow``. Either DataFrame may be empty.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    rules = _normalize_rules(rules)

    with releasing_shuffles(pages.sparkSession):
        domain_matches = join_matching_prefixes(
            urls.select(
                _reverse_host(col("host")).alias("key"), struct("*").alias("row")
            ),
            rules.selectExpr("domain AS key", "'' AS label").distinct(),
        ).selectExpr(
            "point_id", "key", "row.*", "explode_outer(stack.length) AS domain_length"
        )
        rule_matches = join_matching_prefixes(
            domain_matches.selectExpr(
                "concat(left(key, nvl(domain_length, 0)), '/', path) AS key",
                "struct(point_id, page_id, host, path, domain_length) AS row",
            ),
            rules.selectExpr("concat(domain, '/', path) AS key", "verdict AS label"),
        ).selectExpr("row.*", "try_element_at(stack, -1) AS innermost")

    longest_match = expr(
        "max(struct(innermost.length, domain_length, innermost.label)) AS best"
    )
    rule = concat(
        expr("right(host, best.domain_length - 1)"),
        expr("left(path, best.length - best.domain_length - 1)"),
    )
    verdict = coalesce("best.label", lit(default))
    best_matches = rule_matches.groupBy("point_id", *urls.columns).agg(longest_match)
    return best_matches.select(
        *urls.columns, rule.alias("rule"), verdict.alias("verdict")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    domain = _reverse_host(_ascii_lower(col("host"))).alias("domain")
    path = coalesce("path", lit("")).alias("path")
    verdict = when(bool_and(col("verdict").eqNullSafe(ALLOW)), ALLOW).otherwise(BLOCK)
    return (
        rules.filter("host != ''").groupBy(domain, path).agg(verdict.alias("verdict"))
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _reverse_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))
