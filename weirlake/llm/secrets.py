"""Credential detection in text using only Spark SQL functions.

Strong findings are always reported. Weak findings, such as a username, short password or host, are common and only
significant in combination. Each finding therefore has a role, and a weak one is reported only if a finding with a
complementary role is nearby in the same scope: a secret next to an identifier or an endpoint. Scopes are delimited
by blank lines and `[section]` headers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirlake.llm.corpus import bind_once, row_key, sanitized_text
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import materialize_as_parquet

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class SecretDetector:
    """A rule that finds the leftmost non-overlapping matches of `pattern` and keeps those that also match `check`."""

    kind: str
    role: str
    strong: bool
    pattern: str
    check: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_WORD_START_PATTERN = "(?<![A-Za-z0-9])"
_VALUE_CHARACTER_PATTERN = r"""[^\s"',;]"""

DETECTORS = (
    SecretDetector(
        "assign",
        SECRET,
        True,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        check=r"""^[^:=]*+[:=]\x20*+["']?+.{8}""",
    ),
    SecretDetector("access", IDENTIFIER, True, "AKIA[A-Z0-9]{12,}"),
    SecretDetector("hex", SECRET, True, "[0-9a-f]{32,}"),
    SecretDetector(
        "account",
        IDENTIFIER,
        False,
        rf"(?i){_WORD_START_PATTERN}(?:user(?:_?name|_?id)?|uid|login|(?:client|account|app|key)_?s?id){_ASSIGNMENT_PATTERN}{_VALUE_CHARACTER_PATTERN}{{2,}}+",
    ),
    SecretDetector(
        "phrase",
        SECRET,
        False,
        rf"(?i){_WORD_START_PATTERN}(?:pass(?:word|wd|phrase)?|pwd?|pin|secret|token|key){_ASSIGNMENT_PATTERN}{_VALUE_CHARACTER_PATTERN}{{3,}}+"
        r"|(?<=://)[^\s/:@]++:[^\s/:@]++(?=@)",
    ),
    SecretDetector(
        "opaque",
        SECRET,
        False,
        "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+",
        check=r"^(?=[^a-z]*+[a-z])(?=[^A-Z]*+[A-Z])(?=\D*+\d)",
    ),
    SecretDetector(
        "endpoint",
        ENDPOINT,
        False,
        rf"(?i){_WORD_START_PATTERN}(?:[a-z][a-z0-9+]{{1,15}}+://{_VALUE_CHARACTER_PATTERN}++|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_VALUE_CHARACTER_PATTERN}++"
        r"|\d{1,3}(?:\.\d{1,3}){3}:\d{2,5})",
    ),
)

_SCOPE_END_PATTERN = r"\n[ \t\r]*+(?:\n|\[[^\]\n]{1,80}\])"


def find_secrets(
    documents: DataFrame,
    max_gap: int = 200,
    detectors: tuple[SecretDetector, ...] = DETECTORS,
) -> DataFrame:
    """Return doc_id and spans (start, end, kind, strong, linked) per row, with end-exclusive code point offsets.

    Complementary findings are linked if they are at most `max_gap` characters apart. Spans are sorted by start offset,
    then detector order. A weak span that overlaps a strong span with the same role is dropped as redundant. Null and
    empty texts have no spans, and long texts are scanned in full. Every row, including duplicates, gets the spans of
    its own text.
    """
    findings = materialize_as_parquet(_parts(documents, detectors))
    reported = _flag_linked_and_shadowed(findings, max_gap).filter(
        F.col("strong") | F.col("linked") & ~F.col("shadowed")
    )
    span_struct = F.struct("start", "detector", "end", "kind", "strong", "linked")
    spans_by_key = reported.groupBy("key").agg(
        F.sort_array(F.collect_list(span_struct)).alias("spans")
    )
    spans = F.transform("spans", lambda span: span.dropFields("detector"))
    rows = documents.select(row_key()).join(spans_by_key, "key", "left")
    return rows.select("key.doc_id", F.coalesce(spans, F.array()).alias("spans"))


def summarize_secrets(scan_results: DataFrame) -> DataFrame:
    """Summarize `find_secrets` output as counts, a digest of the strong spans, and all spans as `kind:start:end`."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_results.select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS if detector.strong),
        F.sha2(format_spans(F.filter("spans", lambda span: span["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
        F.size(F.filter("spans", lambda span: span["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of the credentials detected in each document."""
    return summarize_secrets(find_secrets(exported_table(spark, data_dir, "documents")))


def _find_relative_matches(detector_id: int, pattern: str, check: str = "") -> Column:
    """Return each match's length and end offset relative to the previous match's end.

    A running sum of the relative offsets gives the absolute end offsets.
    """

    def measure_matches(matches: Column) -> Column:
        def build_match_struct(match: Column, gap: Column) -> Column:
            return F.struct(
                F.lit(detector_id).alias("detector"),
                (F.length(gap) + F.length(match)).alias("advance"),
                F.length(match).alias("length"),
                match.rlike(check).alias("passed"),
            )

        match_structs = F.zip_with(
            matches,
            F.slice(F.split("text", pattern), 1, F.size(matches)),
            build_match_struct,
        )
        return F.when(F.size(matches) > 0, match_structs).otherwise(F.array())

    return bind_once(F.regexp_extract_all("text", F.lit(pattern), 0), measure_matches)


def _parts(documents: DataFrame, detectors: tuple[SecretDetector, ...]) -> DataFrame:
    """Return (key, scope, start, end, detector, kind, role, strong) per finding. Shuffles only metadata, never text."""
    findings = F.concat(
        *(
            _find_relative_matches(detector_id, detector.pattern, detector.check)
            for detector_id, detector in enumerate(detectors)
        )
    )
    with_scopes = bind_once(
        findings,
        lambda matches: F.when(
            F.size(matches) > 0,
            F.concat(matches, _find_relative_matches(-1, _SCOPE_END_PATTERN)),
        ),
    )
    relative_matches = (
        documents.select(row_key(), sanitized_text())
        .select("key", F.posexplode(with_scopes))
        .distinct()
    )
    spans = (
        relative_matches.select("key", "pos", "col.*")
        .withColumn(
            "end",
            F.sum("advance").over(Window.partitionBy("key", "detector").orderBy("pos")),
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn(
            "scope",
            F.count_if(F.col("detector") < 0).over(
                Window.partitionBy("key").orderBy("start")
            ),
        )
        .filter(F.col("passed") & (F.col("detector") >= 0))
    )
    detector_columns = [
        F.get(
            F.lit([getattr(detector, field) for detector in detectors]), "detector"
        ).alias(field)
        for field in ("kind", "role", "strong")
    ]
    return spans.select("key", "scope", "start", "end", "detector", *detector_columns)


def _flag_linked_and_shadowed(findings: DataFrame, max_gap: int) -> DataFrame:
    """Add `linked` and `shadowed` flags using an interval self-join, binned by offset to keep join groups small."""

    def explode_into_bins(margin: int) -> DataFrame:
        first_bin, last_bin = (
            F.floor(offset / (max_gap + 1))
            for offset in (F.col("start") - margin, F.col("end") + margin)
        )
        return findings.withColumn(
            "stretch", F.explode(F.sequence(first_bin, last_bin))
        )

    join_keys = ["key", "scope", "stretch"]
    other_findings = explode_into_bins(0).select(
        *join_keys, F.struct("start", "end", "role", "strong").alias("other")
    )
    gap = F.greatest(
        F.col("other.start") - F.col("end"), F.col("start") - F.col("other.end")
    )
    is_complementary = (F.col("role") == SECRET) != (F.col("other.role") == SECRET)
    return (
        explode_into_bins(max_gap)
        .join(other_findings, join_keys)
        .groupBy(*findings.columns)
        .agg(
            F.bool_or(is_complementary & (gap <= max_gap)).alias("linked"),
            F.bool_or(
                F.col("other.strong")
                & (F.col("role") == F.col("other.role"))
                & (gap < 0)
            ).alias("shadowed"),
        )
    )
