"""Secret detection and redaction using only Spark SQL expressions.

Some secrets can be identified by pattern alone. Others, such as a short password or a bare key, look like ordinary
text and are reported only if the same scope contains another part of a credential, such as an identifier or endpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from barloom.functions.logic import any_of
from barloom.llm.columns import pack_columns, unpack_columns, sanitized_text
from barloom.session import checkpoint_rows


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds leftmost, non-overlapping matches of ``pattern`` and keeps those containing the regex ``demand``."""

    kind: str
    pattern: str
    demand: str = ""


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_LOOSE_VALUE_CHAR = r"""[^\s"',;&<>\[\]]"""
_SECRET_NAME = "password|passwd|secret|token|api_?key"
_PASSWORD_NAME = "passphrase|pass|pwd"
_IDENTIFIER_NAME = "user(?:_?(?:name|id))?|uid|login|(?:client|app|key|tenant)_?id|account_?(?:name|s?id)"
_ENDPOINT_NAME = "host(?:name)?|server|endpoint"
_URL_COMPONENT_CHAR = r"[^\s:/@\[\]]"

# Reported regardless of context.
STRONG_RULES = (
    SecretRule(
        "assign",
        f"(?i:{_SECRET_NAME}){_ASSIGNMENT}{_VALUE_CHAR}+",
        f"^[A-Za-z_]+{_ASSIGNMENT}{_VALUE_CHAR}{{8}}",
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# Reported only as parts of a credential.
WEAK_RULES = (
    SecretRule(
        "password",
        f"(?<![A-Za-z])(?i:{_SECRET_NAME}|{_PASSWORD_NAME}){_ASSIGNMENT}{_LOOSE_VALUE_CHAR}{{4,}}"
        f"|(?<=:)(?<=://{_URL_COMPONENT_CHAR}{{1,128}}:){_URL_COMPONENT_CHAR}++(?=@)",
    ),
    SecretRule(
        "key", "[A-Za-z0-9+/_-]{20,}={0,2}", "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"
    ),
    SecretRule(
        "identifier",
        f"(?<![A-Za-z])(?i:{_IDENTIFIER_NAME}){_ASSIGNMENT}{_LOOSE_VALUE_CHAR}{{2,}}|(?<=://){_URL_COMPONENT_CHAR}++(?=:{_URL_COMPONENT_CHAR}++@)",
    ),
    SecretRule(
        "endpoint",
        f"(?<![A-Za-z])(?:[A-Za-z][A-Za-z0-9+]{{1,15}}://|(?i:{_ENDPOINT_NAME}){_ASSIGNMENT}){_LOOSE_VALUE_CHAR}{{3,}}",
    ),
)
STRONG_KINDS = [rule.kind for rule in STRONG_RULES]

# A blank line, a section header or a document separator starts a new scope.
_SCOPE_BREAK = SecretRule(
    "break", r"\n[\x20\t\r]*+(?:\[[^\]\n]++\]|---)?[\x20\t\r]*+(?=\n)"
)
_RULES = (*STRONG_RULES, *WEAK_RULES, _SCOPE_BREAK)
# The kinds that confirm each weak secret, then the confirmed secret kinds that confirm each context match.
_SECRET_COMPLEMENTS = {
    "password": ("access", "identifier", "endpoint"),
    "key": ("access", "identifier"),
}
_CONTEXT_COMPLEMENTS = dict.fromkeys(
    ("identifier", "endpoint"), ("assign", "password", "key")
)
# Match ":" or "=" after a name, space or quote. A lookbehind is much faster than trying each name at every position.
_ASSIGNMENT_PREFILTER = (
    f"""[:=](?<=(?i:{_SECRET_NAME}|{_PASSWORD_NAME}|{_IDENTIFIER_NAME}|[ "'])[:=])"""
)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Add a ``secrets`` column with the spans detected in each full text, sorted by start offset, then rule order.

    Each span has a ``kind``, code point offsets ``start`` and ``end`` (exclusive), and the equivalent UTF-8 offsets
    ``start_byte`` and ``end_byte``. A weak match is reported only if a complementary match is in the same scope, at
    any distance. Null or empty text has no spans, and duplicate rows each get their own spans.
    """
    return unpack_columns(_with_spans(documents), secrets=col("secrets"))


def redact_secrets(documents: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
    """Replace each span that :func:`scan_secrets` finds in ``text`` with ``marker``; overlapping spans share a marker.

    All rows are preserved. Text without secrets, including null, is unchanged.
    """

    def redact_bytes(text_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            return substring(text_bytes, start + 1, end - start).cast("string")

        redaction_starts = F.filter(
            "cuts", lambda boundary: boundary["start_byte"] >= boundary["covered_to"]
        )
        clean_segments = transform(
            redaction_starts,
            lambda boundary: decode_slice(
                boundary["covered_to"], boundary["start_byte"]
            ),
        )
        return array_join(
            array_append(
                clean_segments,
                decode_slice(array_max("secrets.end_byte"), length(text_bytes)),
            ),
            marker,
        )

    # Bind the bytes to a lambda variable so they are copied once rather than once per segment.
    redacted_text = transform(
        array(make_valid_utf8("row.text").cast("binary")), redact_bytes
    )[0]
    scanned_df = _with_spans(documents.where(_may_contain_secret()))
    redacted_df = unpack_columns(
        scanned_df,
        text=when(size("secrets") > 0, redacted_text).otherwise(col("row.text")),
    )
    # Nearly all documents fail the prefilter, so they bypass the join and are never shuffled.
    return documents.where(~_may_contain_secret()).union(redacted_df)


def _may_contain_secret() -> Column:
    """Return a cheap prefilter that matches every text containing a secret and rejects most others."""
    text = coalesce(col("text").cast("string"), lit(""))
    has_assignment = (text.contains(":") | text.contains("=")) & text.rlike(
        _ASSIGNMENT_PREFILTER
    )
    return (
        has_assignment
        | text.contains("://")
        | text.contains("AKIA")
        | text.rlike("[0-9a-f]{32}")
    )


def _with_spans(documents: DataFrame) -> DataFrame:
    """Return packed rows with ``secrets`` and ``cuts`` (each span's start byte and the maximum preceding end byte)."""
    # Include doc_id in the join key so that duplicate texts do not skew a single task.
    join_key = concat_ws(":", "doc_id", xxhash64("text"))
    candidates = checkpoint_rows(
        _find_candidates(
            documents.where(_may_contain_secret()).select(
                join_key.alias("key"), sanitized_text().alias("text")
            )
        )
    )
    is_strong = col("kind").isin(STRONG_KINDS)
    is_secret = col("is_secret")
    classified_df = candidates.withColumn(
        "is_secret",
        is_strong | _has_complement_in_scope(_SECRET_COMPLEMENTS, lit(True)),
    )
    spans = classified_df.withColumn(
        "reported",
        is_secret | _has_complement_in_scope(_CONTEXT_COMPLEMENTS, is_secret),
    ).where("reported")

    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "covered_to", coalesce(F.max("end_byte").over(preceding_window), lit(0))
    )
    span = struct("kind", "start", "end", "start_byte", "end_byte")
    boundary = struct("start_byte", "covered_to")
    sorted_spans = sort_array(
        collect_list(struct("start", "rule", span.alias("span"), boundary.alias("cut")))
    )
    joined_df = pack_columns(documents, key=join_key).join(
        spans.groupBy("key").agg(sorted_spans.alias("found")), "key", "left"
    )
    return joined_df.select(
        "row",
        coalesce("found.span", array()).alias("secrets"),
        col("found.cut").alias("cuts"),
    )


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Find all rule matches with their offsets and ``scope``, excluding weak matches contained in a strong match."""

    def measure_matches(rule_index: int, rule: SecretRule) -> Column:
        """Return the lengths of each match and its preceding gap, whose cumulative sums give the offsets."""

        def measure_pair(pair: Column, index: Column) -> Column:
            gap, match = pair["gap"], pair["match"]
            return struct(
                lit(rule_index).alias("rule"),
                index.alias("index"),
                when(match.rlike(rule.demand), rule.kind).alias("kind"),
                length(match).alias("length"),
                octet_length(match).alias("bytes"),
                length(gap).alias("gap_length"),
                octet_length(gap).alias("gap_bytes"),
            )

        matches = regexp_extract_all("text", lit(rule.pattern), 0)
        pairs = arrays_zip(
            split("text", rule.pattern).alias("gap"), matches.alias("match")
        )
        return transform(
            F.filter(pairs, lambda pair: pair["match"].isNotNull()), measure_pair
        )

    matches_df = texts.select(
        "key",
        inline(
            concat(
                *(measure_matches(*indexed_rule) for indexed_rule in enumerate(_RULES))
            )
        ),
    )
    rule_window = Window.partitionBy("key", "rule").orderBy("index")
    end = F.sum(col("gap_length") + col("length")).over(rule_window).cast("int")
    end_byte = F.sum(col("gap_bytes") + col("bytes")).over(rule_window).cast("int")
    offsets = {
        "start": end - col("length"),
        "end": end,
        "start_byte": end_byte - col("bytes"),
        "end_byte": end_byte,
    }
    spans_df = (
        matches_df.repartition("key")
        .distinct()
        .withColumns(offsets)
        .where("kind IS NOT NULL")
    )

    document_window = Window.partitionBy("key").orderBy("start", "rule")
    is_break = col("kind") == _SCOPE_BREAK.kind
    is_strong = col("kind").isin(STRONG_KINDS)
    max_strong_end = F.max(when(is_strong, col("end")).otherwise(0)).over(
        document_window
    )
    scoped_df = spans_df.withColumns(
        {
            "scope": count_if(is_break).over(document_window),
            "certain_to": max_strong_end,
        }
    )
    candidates_df = scoped_df.where(
        ~is_break & (is_strong | (col("end") > col("certain_to")))
    )
    return candidates_df.select("key", "scope", "rule", "kind", *offsets)


def _has_complement_in_scope(complements: dict, is_eligible: Column) -> Column:
    """Check whether a candidate's scope contains a match of a complementary kind that satisfies ``is_eligible``.

    Only the first and last complementary matches in the scope are needed, which avoids a self-join.
    """
    scope_window = Window.partitionBy("key", "scope")

    def has_complement(kind: str) -> Column:
        is_complement = is_eligible & col("kind").isin(*complements[kind])
        first_end = F.min(when(is_complement, col("end"))).over(scope_window)
        if kind != "key":
            return first_end.isNotNull()
        # An identifier's value may look like a key, so require a non-overlapping match to stop it confirming itself.
        last_start = F.max(when(is_complement, col("start"))).over(scope_window)
        return (first_end <= col("start")) | (last_start >= col("end"))

    return any_of((col("kind") == kind) & has_complement(kind) for kind in complements)
