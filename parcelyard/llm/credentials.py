"""Detect secrets in text and link them to surrounding identifiers and endpoints to form credentials.

A *strong* match is always reported. A *weak* match, such as a short password, a user name or a host,
is too common to report on its own and is reported only as part of a credential. A secret links to all
identifiers and endpoints in its scope (its paragraph or configuration file section), regardless of
distance. The implementation uses only built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    get,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from parcelyard.llm.corpus import unused_column_name, text_or_empty
from parcelyard.scratch import staged

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BORDER = "border"


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule. The pattern's only capture group is the span, and must end where the match ends.

    A weak secret is reported only if it links to a match with one of the roles in ``needs``. ``cue`` is a
    cheaper prefilter regex that every match of the pattern contains; a text is fully scanned only if it
    matches a pattern that has a cue. A ``named`` pattern also reports where its match begins, before the span.
    """

    kind: str
    role: str
    pattern: str
    cue: str | None = None
    strong: bool = False
    shortest: int = 1
    needs: tuple[str, ...] = ()
    named: bool = False


_NAMED, _LONG = "[:=]", "[A-Za-z0-9+/]{20}"
_ASSIGNMENT = r"""["']?+\x20*+[:=]\x20*+["']?+"""
_PLAIN = "[A-Za-z0-9+/_.=-]"
_ANY = r"""[^\s"',;]"""
_SECRET_NAME = "password|passwd|secret|token|api_?key"
_ACCOUNT_NAME = (
    "user(?:_?name|_?id)?|uid|login|account(?:_?name|_?id)?|(?:client|app|key)_?id"
)
_HOST = r"([A-Za-z0-9][A-Za-z0-9.-]*+(?::\d++)?+)"
_MIXED_CHARS_LOOKAHEAD = (
    "(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])(?=[A-Za-z+/]*+[0-9])"
)
_LOGIN_OPTIONS = {"cue": _NAMED, "needs": (IDENTIFIER, ENDPOINT)}

# Spans with the same start are listed in this order.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        f"(?i:{_SECRET_NAME}){_ASSIGNMENT}({_PLAIN}+)",
        _NAMED,
        strong=True,
        shortest=6,
        named=True,
    ),
    CredentialPattern("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})", _LONG, strong=True),
    CredentialPattern("hex", SECRET, "([0-9a-f]{24,})", _LONG, strong=True),
    CredentialPattern(
        "password",
        SECRET,
        f"(?i:{_SECRET_NAME}){_ASSIGNMENT}(?!{_PLAIN}{{6,999}}+(?!{_ANY}))({_ANY}+)",
        **_LOGIN_OPTIONS,
    ),
    CredentialPattern(
        "password",
        SECRET,
        f"(?<![A-Za-z])(?i:pwd|pass(?:phrase)?){_ASSIGNMENT}({_ANY}+)",
        **_LOGIN_OPTIONS,
    ),
    CredentialPattern(
        "password", SECRET, r"://[^\s:/@]*+:([^\s/@]++)(?=@)", **_LOGIN_OPTIONS
    ),
    CredentialPattern(
        "blob",
        SECRET,
        f"(?<![A-Za-z0-9+/.]){_MIXED_CHARS_LOOKAHEAD}([A-Za-z0-9+/]{{20,}}=*)",
        _LONG,
        needs=(IDENTIFIER,),
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        f"(?<![A-Za-z])(?i:{_ACCOUNT_NAME}){_ASSIGNMENT}(?!AKIA[A-Z0-9]{{16}})({_ANY}+)",
    ),
    CredentialPattern("account", IDENTIFIER, r"://([^\s:/@]++)(?=:[^\s/@]++@)"),
    CredentialPattern("endpoint", ENDPOINT, rf"://(?:[^\s/@]*+@)?{_HOST}"),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        f"(?<![A-Za-z])(?i:host(?:name)?|server|endpoint){_ASSIGNMENT}{_HOST}(?!://)",
    ),
    # A blank line, a [section] header or a horizontal rule ends a scope.
    CredentialPattern(
        "border", BORDER, r"(\n)(?=[ \t]*+(?:\[[^\[\]\n]*+\]|-{3,}+)?[ \t\r]*+\n)"
    ),
)

SPAN_SCHEMA = (
    "struct<start: bigint, end: bigint, kind: string, strong: boolean, origin: bigint>"
)
CREDENTIAL_SCHEMA = (
    f"struct<secret: {SPAN_SCHEMA}, identifier: {SPAN_SCHEMA}, endpoint: {SPAN_SCHEMA}>"
)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``spans`` (all reported matches) and ``credentials`` (secrets linked to an identifier or endpoint).

    Both are sorted by position. Positions are zero-based code point offsets, and ends are exclusive.
    Matches in the same scope are linked unless they overlap, and ``spans`` includes every match linked to
    a reported secret. Each credential holds the secret's nearest identifier and nearest endpoint, with ties
    going to the earlier one. Each row is evaluated independently and returned exactly once. Null or empty
    text has no spans.

    For an assignment, the span covers the value and ``origin`` is the start of the preceding name. For
    any other span, ``origin`` equals ``start``.
    """
    findings_col = unused_column_name(docs, "found")
    result_cols = {name: col(findings_col)[name] for name in ("spans", "credentials")}
    return (
        _with_findings(docs, findings_col).withColumns(result_cols).drop(findings_col)
    )


def redact_secrets(docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace each run of overlapping spans with ``mask``. Texts without spans, including nulls, are unchanged."""
    findings_col = unused_column_name(docs, "found")
    spans = col(findings_col)["spans"]
    # With starts and ends sorted independently, there is a gap wherever an end is at or before the next start.
    ends = array_prepend(array_sort(spans["end"]), 0)
    starts = array_append(spans["start"], length("text"))
    gaps = F.filter(
        arrays_zip(ends.alias("a"), starts.alias("b")), lambda gap: gap["a"] <= gap["b"]
    )

    def extract_gaps(chars: Column) -> Column:
        return transform(
            gaps,
            lambda gap: array_join(
                F.slice(chars, gap["a"] + 1, gap["b"] - gap["a"]), ""
            ),
        )

    # Split once and slice the array, because each substring call would rescan the text from the start.
    redacted = array_join(transform(array(split("text", "")), extract_gaps)[0], mask)
    text = when(size(spans) > 0, redacted).otherwise(col("text"))
    return (
        _with_findings(docs, findings_col).withColumn("text", text).drop(findings_col)
    )


def _with_findings(docs: DataFrame, findings_col: str) -> DataFrame:
    """Add the findings as a struct column. Texts rejected by the prefilter are never staged or shuffled."""
    row_id_col = unused_column_name(docs, "row")
    candidates_df = staged(
        docs.where(_may_contain_secret()).withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    matches_df = staged(
        _match_patterns(
            candidates_df.select(col(row_id_col).alias("row"), text_or_empty())
        )
    )
    findings_df = _aggregate_findings(_link_matches(matches_df)).toDF(
        row_id_col, findings_col
    )
    empty_findings = struct(
        array().cast(f"array<{SPAN_SCHEMA}>").alias("spans"),
        array().cast(f"array<{CREDENTIAL_SCHEMA}>").alias("credentials"),
    )
    scanned_df = (
        candidates_df.join(findings_df, row_id_col, "left")
        .withColumn(findings_col, coalesce(findings_col, empty_findings))
        .drop(row_id_col)
    )
    return (
        docs.where(~_may_contain_secret())
        .withColumn(findings_col, empty_findings)
        .union(scanned_df)
    )


def _may_contain_secret() -> Column:
    text, conditions = text_or_empty(), []
    for prefilter in dict.fromkeys(
        rule.cue for rule in CREDENTIAL_PATTERNS if rule.cue
    ):
        matches = (
            text.rlike(rule.pattern)
            for rule in CREDENTIAL_PATTERNS
            if rule.cue == prefilter
        )
        conditions.append(text.rlike(prefilter) & reduce(or_, matches))
    return reduce(or_, conditions)


def _match_patterns(texts_df: DataFrame) -> DataFrame:
    """Return ``row, scope, part, start, end, origin`` for each pattern's leftmost non-overlapping matches."""

    def extract_segments(pattern_index: int, rule: CredentialPattern) -> Column:
        # Each segment runs from the end of one match to the end of the next, so cumulative lengths give offsets.
        pattern = lit(rf"\G(?s:.*?)({rule.pattern})")
        groups = {"stretch": 0, "length": 2} | ({"matched": 1} if rule.named else {})
        captures = arrays_zip(
            *(
                regexp_extract_all("text", pattern, group).alias(name)
                for name, group in groups.items()
            )
        )
        return transform(
            captures,
            lambda capture: struct(
                lit(pattern_index).alias("part"),
                length(capture["stretch"]).alias("stretch"),
                length(capture["length"]).alias("length"),
                length(capture["matched" if rule.named else "length"]).alias("matched"),
            ),
        )

    matches = concat(
        *(
            extract_segments(pattern_index, rule)
            for pattern_index, rule in enumerate(CREDENTIAL_PATTERNS)
        )
    )
    df = texts_df.select("row", posexplode(matches).alias("turn", "match")).select(
        "row", "turn", "match.*"
    )
    end = F.sum("stretch").over(Window.partitionBy("row", "part").orderBy("turn"))
    scope = count_if(_pattern_attribute("role") == BORDER).over(
        Window.partitionBy("row").orderBy("end")
    )
    df = df.repartition("row").withColumn("end", end).withColumn("scope", scope)
    df = df.where(
        (_pattern_attribute("role") != BORDER)
        & (col("length") >= _pattern_attribute("shortest"))
    )
    start, origin = (
        col("end") - col(length_col) for length_col in ("length", "matched")
    )
    return df.select(
        "row", "scope", "part", start.alias("start"), "end", origin.alias("origin")
    )


def _link_matches(matches_df: DataFrame) -> DataFrame:
    """Return each reported match as ``anchor``, with the nearest ``identifier`` and ``endpoint`` for secrets.

    Each scope is scanned once in each direction, which avoids comparing its matches pairwise.
    """
    role = _pattern_attribute("role")
    location = struct("start", "part", "end", "origin")
    start = col("start")
    end = col("end")
    is_secret = role == SECRET
    scope_window = Window.partitionBy("row", "scope")
    # To exclude overlaps, order secrets by the edge the scan reaches first and other matches by the opposite edge.
    forward_window = scope_window.orderBy(when(is_secret, start).otherwise(end))
    backward_window = scope_window.orderBy(when(is_secret, end).otherwise(start).desc())

    def find_nearest(target_role: str) -> Column:
        candidates = []
        for window, target_edge, secret_edge in (
            (forward_window, -end, -start),
            (backward_window, start, end),
        ):
            nearest = F.min(
                when(
                    role == target_role,
                    struct(target_edge.alias("edge"), location.alias("other")),
                )
            ).over(window)
            candidate = struct(
                (nearest["edge"] - secret_edge).alias("distance"),
                nearest["other"].alias("other"),
            )
            candidates.append(when(is_secret & nearest.isNotNull(), candidate))
        return least(*candidates)["other"].alias(target_role)

    linked_df = matches_df.select(
        "*", location.alias("anchor"), find_nearest(IDENTIFIER), find_nearest(ENDPOINT)
    )
    link_conditions = (
        (col("part") == pattern_index) & col(required_role).isNotNull()
        for pattern_index, rule in enumerate(CREDENTIAL_PATTERNS)
        for required_role in rule.needs
    )
    is_confirmed = reduce(or_, link_conditions, _pattern_attribute("strong"))
    follows_secret = (
        F.min(when(is_secret & is_confirmed, end)).over(scope_window) <= start
    )
    precedes_secret = (
        F.max(when(is_secret & is_confirmed, start)).over(scope_window) >= end
    )
    linked_df = linked_df.withColumn(
        "reported", is_confirmed | (~is_secret & (follows_secret | precedes_secret))
    )
    return linked_df.where("reported").select("row", "anchor", IDENTIFIER, ENDPOINT)


def _aggregate_findings(linked_df: DataFrame) -> DataFrame:
    def to_span(location: Column) -> Column:
        attributes = (
            _pattern_attribute(name, location["part"]) for name in ("kind", "strong")
        )
        return when(
            location.isNotNull(),
            struct(
                location["start"], location["end"], *attributes, location["origin"]
            ).cast(SPAN_SCHEMA),
        )

    link_cols = ("anchor", IDENTIFIER, ENDPOINT)
    has_link = coalesce(IDENTIFIER, ENDPOINT).isNotNull()
    aggregated_df = linked_df.groupBy("row").agg(
        sort_array(collect_set("anchor")).alias("places"),
        sort_array(collect_set(when(has_link, struct(*link_cols)))).alias("links"),
    )
    credentials = transform(
        "links",
        lambda link: struct(*(to_span(link[name]) for name in link_cols)).cast(
            CREDENTIAL_SCHEMA
        ),
    )
    return aggregated_df.select(
        "row",
        struct(
            transform("places", to_span).alias("spans"),
            credentials.alias("credentials"),
        ),
    )


def _pattern_attribute(field: str, pattern_index: Column | str = "part") -> Column:
    return get(
        lit([getattr(rule, field) for rule in CREDENTIAL_PATTERNS]), pattern_index
    )
