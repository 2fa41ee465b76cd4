"""Detection and redaction of multi-part credentials using built-in Spark functions.

A username, short password or server address is weak evidence on its own. Such weak matches are
reported only when a complementary match occurs nearby in the same scope.
"""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlake.llm.columns import bind, document_key, with_lookup_columns
from lotlake.session import materialize_for_join

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
# A scope is a paragraph or a section of a configuration file. It ends at a blank line, a
# `[section]` heading or a `---` separator.
SCOPE_BREAK_PATTERN = r"\n[ \t]*+(?:\[[^\[\]\n]+\]|---)?[ \t\r]*\n"
SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string, weak: boolean>>"


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of credential component.

    Matches are leftmost, non-overlapping and confined to a single line. Those that don't contain
    the `confirm` pattern are dropped. Every match must contain one of the literals in `signs`,
    which act as a prefilter so that texts without any skip the much slower regex search.
    """

    kind: str
    role: str
    pattern: str
    confirm: str = ""
    weak: bool = False
    signs: tuple[str, ...] = ("",)


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_NAME_START_PATTERN = "(?i)(?<![a-z])"
_VALUE_CHAR_PATTERN = r"""[^\s"',;]"""

BASE_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        confirm=rf"^\w+{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{8}}",
        signs=_ASSIGNMENT_OPERATORS,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}", signs=("AKIA",)),
    Detector("hex", SECRET, "[0-9a-f]{32,}"),
)
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "account",
        IDENTIFIER,
        rf"{_NAME_START_PATTERN}(?:user(?:_?name|[_ ]?id)?|login|uid|client_?id|account_?(?:name|sid)"
        rf"|access_?key_?id){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{2,}}",
        weak=True,
        signs=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"{_NAME_START_PATTERN}(?:pass(?:word|wd|phrase)?|pwd|secret|token"
        rf"|(?:api|access|account|secret)_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{4,}}",
        weak=True,
        signs=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "opaque",
        SECRET,
        "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}",
        confirm="^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])",
        weak=True,
    ),
    Detector(
        "url_login",
        SECRET,
        r"(?<=://)[^\s/:@]*+:[^\s/@]++(?=@)",
        weak=True,
        signs=("://",),
    ),
    Detector(
        "url",
        ENDPOINT,
        r"(?<![a-z+])[a-z][a-z+]{1,19}://(?:(?=[^\s/@]++@)|"
        + _VALUE_CHAR_PATTERN
        + "+)",
        weak=True,
        signs=("://",),
    ),
    Detector(
        "server",
        ENDPOINT,
        rf"{_NAME_START_PATTERN}(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}\w{_VALUE_CHAR_PATTERN}+",
        weak=True,
        signs=_ASSIGNMENT_OPERATORS,
    ),
)


def find_credentials(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, max_distance: int = 200
) -> DataFrame:
    """Add `secret_spans`, each with `start`, exclusive `end`, `kind` and a `weak` flag.

    Offsets are zero-based and count code points. Spans are sorted by start, then detector order.
    A weak secret is reported if an identifier or endpoint is within `max_distance` characters in
    the same scope, and vice versa; overlapping matches don't support each other. A weak match
    contained in a strong match is dropped. Null or empty text has no spans, and duplicate rows
    each get the spans of their text.
    """
    matches = materialize_for_join(_find_confirmed_matches(docs, detectors))
    reported = matches.filter(~F.col("weak")).unionByName(
        _find_supported_weak_matches(matches, max_distance)
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "detector", "end", "kind", "weak"))
    )
    spans_by_document = reported.groupBy("document").agg(
        F.transform(sorted_spans, lambda span: span.dropFields("detector"))
    )
    return with_lookup_columns(
        docs,
        document_key(),
        spans_by_document,
        lambda spans: {"secret_spans": F.coalesce(spans, F.array().cast(SPANS_TYPE))},
    )


def redact_spans(
    text: Column, spans: Column, placeholder: str = "[REDACTED]"
) -> Column:
    """Replace spans with a placeholder, merging overlapping or adjacent ones. Null stays null.

    With starts and ends sorted independently, there is a gap wherever an end precedes the next
    start. The text is sliced as fixed-width UTF-32 to avoid scanning from the start per offset.
    """
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(spans.end), F.lit(0).cast("long")),
        F.array_append(F.sort_array(spans.start), F.length(text).cast("long")),
        lambda start, end: F.struct(start.alias("start"), (end - start).alias("chars")),
    )
    unredacted = F.filter(
        gaps, lambda gap, index: (gap.chars > 0) | index.isin(0, F.size(spans))
    )

    def redact(encoded: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            gap_bytes = F.substring(encoded, 4 * gap.start + 1, 4 * gap.chars)
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

        return F.array_join(F.transform(unredacted, extract_gap_text), placeholder)

    return F.when(F.size(spans) > 0, bind(F.encode(text, "UTF-32"), redact)).otherwise(
        text
    )


def _find_confirmed_matches(
    docs: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return one row per confirmed match. Offsets are running sums of match and gap lengths."""
    matches = F.concat(
        *(_extract_matches(index, detector) for index, detector in enumerate(detectors))
    )
    window = Window.partitionBy("document", "detector").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(window)
    return (
        docs.select(document_key().alias("document"), "text")
        .select("document", F.inline(matches))
        .distinct()
        .withColumns({"end": end, "scope": F.sum("scope_breaks").over(window)})
        .filter("confirmed")
        .withColumn("start", F.col("end") - F.col("length"))
        .select("document", "scope", "start", "end", "detector", "kind", "role", "weak")
    )


def _extract_matches(detector_index: int, detector: Detector) -> Column:
    """Extract a detector's matches from `text`, each with metadata about the preceding gap."""

    def annotate_matches(matches: Column) -> Column:
        def build_structs(gaps: Column) -> Column:
            return F.transform(
                matches,
                lambda match, index: F.struct(
                    F.lit(detector_index).alias("detector"),
                    F.lit(detector.kind).alias("kind"),
                    F.lit(detector.role).alias("role"),
                    F.lit(detector.weak).alias("weak"),
                    index.alias("number"),
                    F.length(gaps[index]).alias("gap"),
                    F.regexp_count(gaps[index], F.lit(SCOPE_BREAK_PATTERN)).alias(
                        "scope_breaks"
                    ),
                    F.length(match).alias("length"),
                    match.rlike(detector.confirm).alias("confirmed"),
                ),
            )

        return bind(
            F.when(F.size(matches) > 0, F.split("text", detector.pattern)),
            build_structs,
        )

    passes_prefilter = reduce(or_, map(F.col("text").contains, detector.signs))
    search_text = F.when(passes_prefilter, F.col("text")).otherwise("")
    return bind(
        F.regexp_extract_all(search_text, F.lit(detector.pattern), 0), annotate_matches
    )


def _find_supported_weak_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Find the weak matches to report, using a binned interval join.

    Each scope is split into bins of `max_distance` characters, and matches are compared only in
    bins within range. The cost therefore scales with the match count, even if one text has many.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bounds = F.col("start") - margin, F.col("end") + margin
        first_bin, last_bin = (
            F.floor(bound / max(max_distance, 1)) for bound in bounds
        )
        return df.withColumn("stretch", F.explode(F.sequence(first_bin, last_bin)))

    join_keys = ["document", "scope", "stretch"]
    neighbours = explode_bins(matches, 0).select(
        *join_keys, F.struct("start", "end", "role", "weak").alias("other")
    )
    start = F.col("start")
    end = F.col("end")
    other = F.col("other")
    distance = F.greatest(other.start - end, start - other.end)
    is_complementary = (F.col("role") == SECRET) != (other.role == SECRET)
    return (
        explode_bins(matches.filter("weak"), max_distance)
        .join(neighbours, join_keys)
        .groupBy(*matches.columns)
        .agg(
            F.bool_or(is_complementary & distance.between(0, max_distance)).alias(
                "supported"
            ),
            F.bool_or(~other.weak & (other.start <= start) & (end <= other.end)).alias(
                "covered"
            ),
        )
        .filter("supported AND NOT covered")
        .select(*matches.columns)
    )
