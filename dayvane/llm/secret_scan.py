"""Find and redact credentials using only built-in Spark functions.

Running every regex on every text gets more expensive with each rule. Instead, a single pass builds
an inverted trigram index, each rule's trigram query selects candidates from it, and the regex runs
only on those candidates. A rule with no required trigrams runs on all texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    decode,
    encode,
    expr,
    flatten,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from dayvane.llm import documents
from dayvane.llm.spans import bind_once, prefix_scan
from dayvane.llm.trigram_query import MATCH_ALL, TrigramQuery, trigram_query
from dayvane.operators.lookup import Lookup

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex for one kind of secret. It must never produce an empty match.

    A match is reported only if capture ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of some widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abp]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for every row of ``docs``.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point
    offsets. Secrets are sorted by start, then by rule order. Each rule's matches are leftmost and
    non-overlapping, and a match rejected by ``min_length`` still consumes its text.

    Null and empty texts have no secrets; long texts are not truncated. Rows with duplicate or null
    ids are scanned independently. Other columns are ignored, and empty input produces empty output.
    """
    return _scan(docs.select(documents.doc_id(), "text"), rules).select(
        "row.doc_id", "secrets"
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, marker: str = REDACTED
) -> DataFrame:
    """Replace each secret in ``docs`` with ``marker``. Overlapping secrets share one marker.

    All rows and columns are preserved, regardless of column names. Texts without secrets, including
    nulls, are unchanged. If an ``n_chars`` column exists, it is recomputed for redacted rows.
    """
    secrets = col("secrets")
    redacted = when(size(secrets) > 0, _replace_spans(col("row.text"), secrets, marker))
    updates = {"text": col("redacted"), "n_chars": length("redacted")}
    row = col("row")
    for name in updates.keys() & docs.columns:
        new_value = updates[name].cast(docs.schema[name].dataType)
        row = row.withField(name, coalesce(new_value, f"row.{name}"))
    scanned_df = _scan(docs, rules).withColumn("redacted", redacted)
    return scanned_df.select(row.alias("row")).select("row.*")


def trigram_postings(docs: DataFrame) -> DataFrame:
    """Build an inverted index of (``trigram``, ``id_key``) rows from the lowercased texts.

    The index need not be materialized. Whole-stage codegen fuses a filter on ``trigram`` with
    trigram extraction, so only the requested posting lists take up space.
    """
    lowercased_df = docs.select(
        documents.id_key(), lower(documents.text()).cast("binary").alias("raw")
    )
    positions_df = lowercased_df.withColumn(
        "at", expr("explode(sequence(1, greatest(length(raw) - 2, 1)))")
    )
    return positions_df.selectExpr("string(substring(raw, at, 3)) AS trigram", "id_key")


def find_candidate_documents(
    postings: DataFrame, queries: dict[int, TrigramQuery]
) -> DataFrame:
    """Return each ``id_key`` that matches any query, with the matching keys in ``suspected``."""

    def to_predicate(query: TrigramQuery | str) -> Column:
        if isinstance(query, str):
            return array_contains("trigrams", query)
        return reduce(and_ if query.needs_all else or_, map(to_predicate, query.parts))

    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    matched_postings = postings.filter(col("trigram").isin(query_trigrams))
    query_ids = array_compact(
        array(*(when(to_predicate(query), i) for i, query in queries.items()))
    )
    doc_trigrams = matched_postings.groupBy("id_key").agg(
        collect_set("trigram").alias("trigrams")
    )
    return doc_trigrams.select("id_key", query_ids.alias("suspected")).filter(
        "size(suspected) > 0"
    )


def _scan(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each ``row`` with its ``secrets``. Duplicate ids share only their candidate rules."""
    df = documents.wrap_in_struct(docs, documents.id_key())
    rule_queries = enumerate(trigram_query(rule.pattern) for rule in rules)
    queries = {i: query for i, query in rule_queries if query != MATCH_ALL}
    if queries:
        df = Lookup(
            find_candidate_documents(trigram_postings(docs), queries), ["id_key"]
        ).join_to(df, "left")

    rule_spans = [
        _match_spans(col("row.text").cast("string"), rule, i)
        for i, rule in enumerate(rules)
    ]
    for i in queries:
        rule_spans[i] = when(array_contains("suspected", i), rule_spans[i])
    secrets = transform(
        sort_array(flatten(array_compact(array(*rule_spans)))),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return df.select("row", secrets.alias("secrets"))


def _match_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return the spans matched by ``rule``, or null if nothing matches.

    Spark does not return match offsets, so they are derived from cumulative match and gap lengths.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, prefix_scan(lengths, add), build_span)
        groups = regexp_extract_all(text, lit(rule.pattern), rule.group)
        return array_compact(
            zip_with(spans, groups if rule.group else matches, null_if_short)
        )

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - length(match),
            "rank": rank,
            "end": end,
            "kind": rule.kind,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    def null_if_short(span: Column, group: Column) -> Column:
        return when(length(group) >= rule.min_length, span)

    all_matches = regexp_extract_all(text, lit(rule.pattern), 0)
    return bind_once(
        all_matches, lambda matches: when(size(matches) > 0, to_spans(matches))
    )


def _replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace ``spans``, which must be sorted by start, by joining their gaps with ``marker``.

    The text is sliced as UTF-32 for constant-time indexing. Each gap is prefixed with a byte-order
    mark (BOM) for the decoder to strip, so that a BOM in the original text is preserved.
    """
    gap_starts = concat(array(lit(0)), prefix_scan(spans["end"], greatest))
    gap_ends = concat(spans["start"], array(length(text)))

    def extract_gaps(utf32_bytes: Column) -> Column:
        def decode_gap(start: Column, end: Column) -> Column:
            gap = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return when(
                start <= end, decode(concat(lit(b"\0\0\xfe\xff"), gap), "UTF-32")
            )

        return zip_with(gap_starts, gap_ends, decode_gap)

    return array_join(
        bind_once(encode(make_valid_utf8(text), "UTF-32"), extract_gaps), marker
    )
