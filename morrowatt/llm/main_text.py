"""Main text extraction from web pages by maximum-scoring subsequence (Pasternack and Roth, 2009).

Words have positive scores and tags have negative scores. The magnitude depends on how often tokens
of the same type and context occur inside the main text of labelled pages. A single linear scan then
finds the token span with the highest total score.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.llm.batches import map_batches, map_column, slice_batches, sanitize_text
from morrowatt.llm.joins import bounded_sample
from morrowatt.llm.markup import ARTICLE, INSET, UNMARKED, iter_text_blocks, tokenize

SAMPLE_PAGES = 2000
# Penalty, in words, for a tag that never occurs in the main text.
TAG_COST = 3.25
# Smoothing pseudo-count: the number of labelled tokens needed to outweigh a feature's prior.
_PRIOR_TOKEN_COUNT = 20
# Elements that typically make up body text.
_PROSE_TAGS = frozenset("blockquote br h1 h2 h3 h4 h5 h6 inline p pre".split())

Feature = tuple[str, bool, str]


@dataclass(frozen=True)
class TokenWeights:
    """Learned weights per (zone, is_tag, element) feature. Unseen features use their prior."""

    learned: Mapping[Feature, float] = field(default_factory=dict)

    def extract(self, html: str) -> str:
        tokens = tokenize(html)
        start, end = find_max_score_span(
            token.count
            * (
                self.learned.get(token.feature)
                or _compute_token_weight(token.feature, 0, 0)
            )
            for token in tokens
        )
        # Include overlapping blocks in full, even if the span starts or ends at a tag inside one.
        blocks = (
            text
            for text, first, last in iter_text_blocks(tokens)
            if first < end and last > start
        )
        return "\n".join(blocks)


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Replace `html` with `text`: the blocks of the highest-scoring span, one per line.

    Character references are decoded and whitespace within a block is collapsed. Boilerplate inside
    the span, such as an advert between paragraphs, is excluded. A null page, or one without body
    text, produces an empty string. Rows are processed independently without a shuffle, so duplicate
    rows are preserved. Other columns pass through, except an existing `text` column.
    """

    def extract_batch(html_array: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [weights.extract(html) for html in html_array.to_pylist()], pa.string()
            )
        ]

    return map_column(
        pages.withColumn("html", sanitize_text("html")),
        "html",
        extract_batch,
        "text string",
    )


def fit_token_weights(
    pages: DataFrame, label_col: str | None = None, sample_pages: int = SAMPLE_PAGES
) -> TokenWeights:
    """Fit token weights on the `html` of at most `sample_pages` pages.

    `label_col` holds a page's ground-truth main text. If it is missing, labels are derived from the
    page's article or main element. Pages with neither are ignored.
    """
    ground_truth = F.col(label_col) if label_col else F.lit(None).cast("string")
    sample = bounded_sample(
        pages.select(sanitize_text("html"), ground_truth.alias("truth")), sample_pages
    )
    column_names = ["zone", "is_tag", "element", "inside", "tokens"]

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple] = Counter()
        for batch in slice_batches(batches, "html"):
            for page in batch.to_pylist():
                for feature, in_main_text, count in _label_tokens(
                    page["html"], page["truth"]
                ):
                    counts[*feature, in_main_text] += count
        if counts:
            yield pa.record_batch(
                [*map(list, zip(*counts)), list(counts.values())], column_names
            )

    schema = "zone string, is_tag boolean, element string, inside boolean, tokens long"
    by_feature = map_batches(sample, count_tokens, schema).groupBy(
        "zone", "is_tag", "element"
    )
    totals = by_feature.agg(F.expr("sum(if(inside, tokens, 0))"), F.sum("tokens"))
    return TokenWeights(
        {row[:3]: _compute_token_weight(row[:3], *row[3:]) for row in totals.collect()}
    )


def find_max_score_span(scores: Iterable[float]) -> tuple[int, int]:
    """Return the first maximum-sum span (Kadane's algorithm); empty if no score is positive."""
    best_span, best_sum = (0, 0), 0.0
    start, running_sum = 0, 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_span, best_sum = (start, end), running_sum
    return best_span


def _label_tokens(
    html: str, ground_truth: str | None
) -> Iterator[tuple[Feature, bool, int]]:
    tokens = tokenize(html)
    if ground_truth is None:
        main_indices = [i for i, token in enumerate(tokens) if token.zone == ARTICLE]
    else:
        lines = set(ground_truth.split("\n"))
        block_bounds = (
            (first - 1, last)
            for text, first, last in iter_text_blocks(tokens)
            if text in lines
        )
        main_indices = [i for bounds in block_bounds for i in bounds]
    for i, token in enumerate(tokens if main_indices else []):
        in_main_text = main_indices[0] <= i <= main_indices[-1]
        yield token.feature, in_main_text, token.count
        if token.zone == ARTICLE:
            # Article tokens also serve as training data for pages without article markup.
            yield (UNMARKED, *token.feature[1:]), in_main_text, token.count


def _compute_token_weight(
    feature: Feature, main_text_count: int, total_count: int
) -> float:
    zone, is_tag, element = feature
    if zone != UNMARKED:
        prior = 0.98 if zone in (ARTICLE, INSET) else 0.001
    elif is_tag:
        prior = 0.9 if element in _PROSE_TAGS else 0.3
    else:
        prior = 0.2 if element == "a" else 0.9
    probability = (main_text_count + _PRIOR_TOKEN_COUNT * prior) / (
        total_count + _PRIOR_TOKEN_COUNT
    )
    return -TAG_COST * (1 - probability) if is_tag else probability
