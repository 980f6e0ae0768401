"""Detect and mask secrets using only built-in Spark functions.

Three regexes match well-known secret formats. In addition, any long run of key characters is
flagged if it is far more likely under the Markov model of random strings than under that of
identifiers. The scan is a projection: it needs no shuffle and runs in time linear in text length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.llm.expressions import bind_once
from morrowatt.llm.secret_model import RandomnessModel

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
MIN_ASSIGNED_LENGTH = 12
# In nats: a candidate must be about 22,000 times more likely as a random string than as an identifier.
MIN_EVIDENCE = 10.0
MASK = "[SECRET]"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"
_KEY_CANDIDATE_PATTERN = r"(?<![\w+/-])[\w+/-]{16,}+={0,2}"
_SPANS_SCHEMA = "array<struct<start: int, kind: int, end: int>>"
_PREFIX_SUM_CHUNK_SIZE = 256


def find_secrets(
    documents: DataFrame, model: RandomnessModel, min_evidence: float = MIN_EVIDENCE
) -> DataFrame:
    """Add or replace a `secrets` column with the `kind`, `start` and `end` of each secret in `text`.

    Positions are zero-based code point offsets with exclusive ends. Spans are sorted by start, then
    in KINDS order; spans of different kinds may overlap. A null or empty text has no spans. Rows
    are scanned independently, so duplicate rows and all other columns are preserved.
    """
    return documents.withColumn(
        "secrets", secret_spans(F.col("text"), model, min_evidence)
    )


def mask_secrets(
    documents: DataFrame, model: RandomnessModel, min_evidence: float = MIN_EVIDENCE
) -> DataFrame:
    """Replace secrets in `text` with MASK, merging adjacent or overlapping spans. Nulls stay null."""
    text = F.col("text")
    masked_text = bind_once(
        secret_spans(text, model, min_evidence),
        lambda spans: F.when(F.size(spans) == 0, text).otherwise(
            _mask_spans(text, spans)
        ),
    )
    return documents.withColumn("text", masked_text)


def secret_spans(text: Column, model: RandomnessModel, min_evidence: float) -> Column:
    """Build the column expression used by `find_secrets`."""
    text = F.coalesce(text, F.lit(""))

    def is_value_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    spans = F.concat(
        _find_match_spans(text, "assign", _ASSIGNMENT_PATTERN, is_value_long_enough),
        _find_match_spans(
            text, "access", _ACCESS_KEY_PATTERN, lambda match: F.lit(True)
        ),
        _find_match_spans(text, "hex", _HEX_PATTERN, lambda match: F.lit(True)),
        _find_match_spans(
            text,
            "random",
            _KEY_CANDIDATE_PATTERN,
            lambda match: model.evidence(match) >= min_evidence,
        ),
    )
    return F.transform(
        F.sort_array(spans),
        lambda span: F.struct(
            F.lit(list(KINDS))[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def _find_match_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of matches that satisfy `predicate`, using prefix sums of match and gap lengths."""

    def evaluate_match(match: Column) -> Column:
        return F.struct(
            F.length(match).alias("length"), predicate(match).alias("accepted")
        )

    def to_span(match: Column, end: Column) -> Column:
        span = F.struct(end - match["length"], F.lit(KINDS.index(kind)), end)
        return F.when(match["accepted"], span)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        end_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + match["length"]
        )
        spans = F.filter(
            F.zip_with(matches, _prefix_sums(end_deltas), to_span), F.isnotnull
        )
        any_accepted = F.array_contains(matches["accepted"], True)
        return F.when(any_accepted, spans.cast(_SPANS_SCHEMA)).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return bind_once(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), evaluate_match),
        build_spans,
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty array, in chunks because each append copies the array."""

    def running_totals(initial: Column, values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial).cast("array<int>"),
            lambda acc, value: F.concat(acc, F.array(F.element_at(acc, -1) + value)),
        )

    def split_into_chunks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_PREFIX_SUM_CHUNK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(values, start, _PREFIX_SUM_CHUNK_SIZE)
        )

    def accumulate_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(running_totals(F.lit(0), totals), 1, F.size(chunks))
        return F.zip_with(
            offsets,
            chunks,
            lambda offset, chunk: F.slice(
                running_totals(offset, chunk), 2, _PREFIX_SUM_CHUNK_SIZE
            ),
        )

    return F.flatten(
        bind_once(bind_once(numbers, split_into_chunks), accumulate_chunks)
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    # With starts and ends sorted independently, unmasked segments run from the i-th end to the next
    # start. Padding the text with a space on each side keeps the first and last segments non-empty.
    ends = F.concat(F.array(F.lit(-1)), F.sort_array(spans["end"]))
    starts = F.concat(spans["start"], F.array(F.length(text) + 1))
    segments = F.filter(
        F.zip_with(
            ends,
            starts,
            lambda end, start: F.struct(end.alias("at"), (start - end).alias("length")),
        ),
        lambda segment: segment["length"] > 0,
    )

    def join_segments(utf32_bytes: Column) -> Column:
        """Join the segments, each prefixed with MASK. UTF-32 allows constant-time indexing."""

        def prefix_with_mask(segment: Column) -> Column:
            segment_bytes = F.substr(
                utf32_bytes, 4 * (segment["at"] + 1) + 1, 4 * segment["length"]
            )
            return F.decode(
                F.concat(F.lit(MASK.encode("utf-32-be")), segment_bytes), "UTF-32"
            )

        return F.array_join(F.transform(segments, prefix_with_mask), "")

    padded = bind_once(
        F.encode(F.concat(F.lit(" "), text, F.lit(" ")), "UTF-32"), join_segments
    )
    pad_length = len(MASK) + 2
    return bind_once(
        padded,
        lambda value: F.substr(value, F.lit(pad_length), F.length(value) - pad_length),
    )
