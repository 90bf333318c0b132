"""Detect credentials and use ownership to distinguish leaked secrets from examples.

A key from a vendor's documentation appears in the repositories of many unrelated owners. A real one
appears only under the owner who leaked it, however often they copy it. Candidates are therefore hashed,
and their distinct repositories and owners are counted across the corpus.

Only built-in Spark expressions are used. Documents without a candidate are never shuffled.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from spokeflow.hot_keys import salted_lookup_join
from spokeflow.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex rule for detecting candidate secrets.

    The candidate is capture ``group``, which must end the match of ``pattern`` and have at least ``min_length``
    characters. Matches don't overlap, and one that is too short still consumes its text. ``hint`` is a cheaper
    prefilter regex that must match any text containing a candidate.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hint: str | None = None

    def may_match(self, text: Column) -> Column:
        """Return a prefilter condition that is false only if the text has no candidate."""
        return (
            text.rlike(self.hint) & text.rlike(self.pattern)
            if self.hint
            else text.rlike(self.pattern)
        )

    def matches(self, text: Column) -> Column:
        """Return each match in order with its ``length``, ``value`` and ``advance`` (its end minus the previous end)."""
        full_matches, values = (
            regexp_extract_all(text, lit(self.pattern), group)
            for group in (0, self.group)
        )
        parts = arrays_zip(
            split(text, self.pattern).alias("gap"),
            full_matches.alias("whole"),
            values.alias("value"),
        )
        return transform(
            when(self.may_match(text), parts).otherwise(array()),
            lambda part: struct(
                lit(self.kind).alias("kind"),
                F.length(part["whole"]).alias("length"),
                (F.length(part["gap"]) + F.length(part["whole"])).alias("advance"),
                when(F.length(part["value"]) >= self.min_length, part["value"]).alias(
                    "value"
                ),
            ),
        )


# Assignments to credential-like names, access key ids and long hexadecimal strings.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        hint=r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}""",
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}"),
    Detector("hex", "[0-9a-f]{32,}"),
)
# Tokens with a well-known vendor prefix, passwords in URLs and the bodies of private keys.
EXTENDED_DETECTORS = (
    Detector(
        "vendor",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|sk[-_])[\w-]{20,}",
        hint=r"[-_][\w-]{20}",
    ),
    Detector("url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=6),
    Detector(
        "pem", r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]{64,}+)(?=-----END)", group=1
    ),
)
DETECTORS = BASE_DETECTORS + EXTENDED_DETECTORS

_PLACEHOLDER_PATTERN = "(?i)example|sample|placeholder|changeme|your[-_]|x{6}"
_MIN_DISTINCT_CHARACTERS = 5
_CHUNK_CHARACTERS = 512


@dataclass(frozen=True)
class OwnershipConfig:
    """The owner and repository columns, and the thresholds for classifying a candidate as an example.

    A repository is identified by the (owner, repository) pair. Null counts as a distinct owner or repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    min_owners: int = 3
    min_repositories: int = 5


def scan_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, with findings ordered by start offset and then by detector.

    A finding has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``kind``, the ``digest`` of
    its value, the counts of ``owners`` and ``repositories`` containing that value, and a ``verdict``: ``example``
    if it meets the ownership thresholds, else ``placeholder`` if it looks like a dummy value, else ``live``. Raw
    values are omitted. The full match, including the name in an assignment, spans ``match_start`` to ``end``.

    Null and empty texts have no findings. Duplicate rows are preserved but don't inflate owner or repository counts.
    """
    required_columns = dict.fromkeys(
        ["doc_id", "text", ownership.owner, ownership.repository]
    )
    return _with_findings(documents.select(*required_columns), ownership).select(
        "row.doc_id", "findings"
    )


def redact_secrets(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "<SECRET>",
) -> DataFrame:
    """Return all rows, replacing each run of ``live`` findings in ``text`` with ``mask``.

    If an ``n_chars`` column exists, it is updated for redacted rows. All other values, including nulls, are preserved.
    """
    live_findings = F.filter("findings", lambda finding: finding["verdict"] == "live")
    scanned = _with_findings(documents, ownership).select(
        "row", live_findings.alias("live")
    )
    masked = scanned.withColumn(
        "masked",
        when(size("live") > 0, _mask_spans(_sanitize_text(), col("live"), mask)),
    )
    row = col("row").withField("text", coalesce("masked", "row.text"))
    if "n_chars" in documents.columns:
        length = F.length("masked").cast(documents.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return masked.select(row.alias("row")).select("row.*")


def _with_findings(documents: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    wrapped = documents.select(struct("*").alias("row"))
    may_match = reduce(
        or_, (detector.may_match(col("row.text")) for detector in DETECTORS)
    )
    passes_prefilter = coalesce(may_match, lit(False))
    prefiltered = materialize(
        wrapped.filter(passes_prefilter).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    findings = _classify_candidates(
        materialize(_extract_candidates(prefiltered, ownership)), ownership
    )
    combined = prefiltered.join(findings, "row_no", "left").unionByName(
        wrapped.filter(~passes_prefilter), allowMissingColumns=True
    )
    return combined.select("row", coalesce("findings", array()).alias("findings"))


def _extract_candidates(
    prefiltered: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    """Return one row per candidate, with offsets from a cumulative sum of ``advance`` per document and detector."""
    matches = prefiltered.select(
        "row_no",
        col("row")[ownership.owner].alias("owner"),
        col("row")[ownership.repository].alias("repository"),
        posexplode(
            concat(*(detector.matches(_sanitize_text()) for detector in DETECTORS))
        ).alias("match_no", "match"),
    )
    value = col("match.value")
    match_window = Window.partitionBy("row_no", "match.kind").orderBy("match_no")
    has_few_distinct_chars = (
        size(array_distinct(split(value, ""))) < _MIN_DISTINCT_CHARACTERS
    )
    candidates = matches.withColumn(
        "end", F.sum("match.advance").over(match_window)
    ).filter(value.isNotNull())
    return candidates.withColumns(
        {
            "start": col("end") - F.length(value),
            "match_start": col("end") - col("match.length"),
            "kind": col("match.kind"),
            "digest": sha2(value, 256),
            "looks_made_up": has_few_distinct_chars | value.rlike(_PLACEHOLDER_PATTERN),
        }
    ).drop("match")


def _classify_candidates(
    candidates: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    """Classify the candidates and collect them by ``row_no``. Multi-stage aggregation avoids skew from hot keys."""
    per_owner = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    digest_counts = per_owner.groupBy("digest").agg(
        count("*").alias("owners"), F.sum("count").alias("repositories")
    )
    is_example = (col("owners") >= ownership.min_owners) & (
        col("repositories") >= ownership.min_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_made_up"), "placeholder")
        .otherwise("live")
    )
    position_columns = ["start", "match_no", "end", "match_start"]
    finding_struct = struct(
        *position_columns,
        "kind",
        "digest",
        "owners",
        "repositories",
        verdict.alias("verdict"),
    )
    sorted_findings = transform(
        sort_array(collect_list(finding_struct)),
        lambda finding: finding.dropFields("match_no"),
    )
    return (
        salted_lookup_join(candidates, digest_counts, "digest", "row_no")
        .groupBy("row_no")
        .agg(sorted_findings.alias("findings"))
    )


def _sanitize_text() -> Column:
    """Replace invalid UTF-8 in the text so that regex and substring offsets agree."""
    return make_valid_utf8("row.text")


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the text outside the spans with ``mask``. Each gap runs from the n-th smallest end to the next start."""
    gap_starts = array_prepend(sort_array(spans["end"]), 0)
    gap_ends = array_append(spans["start"], F.length(text))
    gaps = F.filter(
        arrays_zip(gap_starts.alias("first"), gap_ends.alias("stop")),
        lambda gap: gap["first"] <= gap["stop"],
    )
    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}"), 0)
    # Bind the chunks to a lambda argument so they are evaluated once rather than once per gap.
    segments = transform(
        array(chunks),
        lambda bound_chunks: transform(
            gaps, lambda gap: _substring_from_chunks(bound_chunks, gap)
        ),
    )[0]
    return array_join(segments, mask)


def _substring_from_chunks(chunks: Column, span: Column) -> Column:
    """Extract a substring from only the chunks it overlaps, to avoid scanning from the start of the full text."""
    first_chunk, last_chunk = (
        floor(span[field] / _CHUNK_CHARACTERS).cast("int")
        for field in ("first", "stop")
    )
    covering_text = array_join(
        F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
    )
    return substr(
        covering_text,
        span["first"] % _CHUNK_CHARACTERS + 1,
        span["stop"] - span["first"],
    )
