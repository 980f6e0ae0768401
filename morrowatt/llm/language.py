"""Language identification that combines text evidence with source metadata.

    posterior  ~  P(text | language) * P(declared language | language) * P(language | host)

Each row first gets a soft vote based on its text alone. The votes are aggregated to estimate the
reliability of declared languages and the language distribution of each host, domain and domain
suffix. Each level's prior is its votes smoothed towards the parent level. Estimates are
leave-one-out, so no vote is counted at two levels or for its own row. Vectors have one entry per
language, plus a final entry for undetermined text.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.llm.batches import build_list_array, map_column, sanitize_text
from morrowatt.llm.expressions import bind_once
from morrowatt.llm.joins import skew_join
from morrowatt.llm.trigrams import UNDETERMINED, TrigramModel
from morrowatt.sources.scratch import materialize

MIN_PROBABILITY = 0.65
# Weight of the parent level's prior, as a pseudo-count of votes.
SMOOTHING_VOTES = 10.0
# Prior odds in favour of a country suffix's language, and of a declared language being correct.
SUFFIX_ODDS = 20.0
DECLARED_ODDS = 20.0

# Country-code TLDs, keyed by their dominant language.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN_SUFFIX_PATTERN = r"\.((?:(?:ac|co|com|edu|gov|net|org)\.)?[a-z]{2}|[a-z][^.]*)$"
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)""",
)


def extract_declared_language(html_col: str) -> Column:
    """Extract the language declared in a page's HTML, or null if there is none."""
    return F.coalesce(
        *(
            F.nullif(F.regexp_extract(html_col, p, 1), F.lit(""))
            for p in _DECLARED_LANGUAGE_PATTERNS
        )
    )


def identify_languages(
    df: DataFrame,
    model: TrigramModel,
    id_cols: Sequence[str] = ("doc_id",),
    address: str | None = None,
    declared: str | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return each row's `id_cols`, most likely `language`, its `probability`, and `accepted` flag.

    `text` is classified using the optional columns `address` (a URL or host name) and `declared`
    (a tag such as "en-GB"). `text_language` is the prediction from the text alone. Text that is
    null, has no letters or matches no known language is labelled "und". `accepted` is false for
    "und" and for probabilities below `min_probability`. Null addresses are treated as one host,
    and null declarations are ignored. Ties are broken by language name. Duplicate rows each
    contribute a vote and get a result.
    """
    classes = [*model.languages, UNDETERMINED]
    class_labels = F.lit(classes)
    scored = materialize(_compute_text_evidence(df, model, id_cols, address, declared))
    with_votes = scored.withColumn(
        "vote", _scale_vector(_softmax(F.col("likelihoods")), F.sign("trigrams"))
    )
    host_priors = _compute_host_priors(with_votes, classes)
    with_priors = skew_join(
        with_votes.drop("suffix", "domain"), host_priors, "host", by="ids"
    )

    prior = _smooth_leave_one_out("votes", "vote", F.col("prior"))
    metadata_weights = F.zip_with(
        prior,
        _compute_declared_likelihoods(with_votes, len(classes)),
        lambda a, b: a * b,
    )
    log_posterior = F.zip_with(
        "likelihoods",
        metadata_weights,
        lambda log_likelihood, weight: log_likelihood + F.log(weight),
    )
    with_posterior = with_priors.withColumn("posterior", _softmax(log_posterior))

    def predict_language(scores_col: str) -> Column:
        top_label = class_labels[
            F.array_position(scores_col, F.array_max(scores_col)) - 1
        ]
        return F.when(F.col("trigrams") > 0, top_label).otherwise(UNDETERMINED)

    return with_posterior.select(
        "ids.*",
        predict_language("posterior").alias("language"),
        F.when(F.col("trigrams") > 0, F.array_max("posterior"))
        .otherwise(1.0)
        .alias("probability"),
        predict_language("likelihoods").alias("text_language"),
    ).withColumn(
        "accepted",
        (F.col("language") != UNDETERMINED) & (F.col("probability") >= min_probability),
    )


def _compute_text_evidence(
    df: DataFrame,
    model: TrigramModel,
    id_cols: Sequence[str],
    address: str | None,
    declared: str | None,
) -> DataFrame:
    """Return one narrow row per text with its source keys, declared language and log-likelihoods."""

    def lower_or_empty(column: str | None) -> Column:
        return F.lower(F.coalesce(column, F.lit(""))) if column else F.lit("")

    def score_texts(texts: pa.Array) -> list:
        trigram_counts, scores = model.score(texts)
        return [
            trigram_counts,
            build_list_array(
                scores.ravel(), np.arange(len(texts) + 1) * scores.shape[1]
            ),
        ]

    host = F.btrim(
        F.regexp_extract(lower_or_empty(address), _HOST_PATTERN, 1), F.lit(".")
    )
    suffix = F.regexp_extract(host, _DOMAIN_SUFFIX_PATTERN, 1)
    domain = F.when(suffix.contains("."), F.substring_index(host, ".", -3)).otherwise(
        F.when(suffix == "", host).otherwise(F.substring_index(host, ".", -2))
    )
    tag = F.regexp_extract(lower_or_empty(declared), "[a-z]+", 0)
    known_tags = F.lit(
        [*(language.lower() for language in model.languages), UNDETERMINED]
    )
    tag_index = F.pmod(F.array_position(known_tags, tag) - 1, F.size(known_tags))
    features = df.select(
        F.struct(*id_cols).alias("ids"),
        suffix.alias("suffix"),
        F.xxhash64(domain).alias("domain"),
        F.xxhash64(host).alias("host"),
        F.when(tag != "", tag_index).alias("declared"),
        sanitize_text(),
    )
    return map_column(
        features, "text", score_texts, "trigrams long, likelihoods array<double>"
    )


def _compute_host_priors(votes_df: DataFrame, classes: list[str]) -> DataFrame:
    """Compute each host's `votes`, row count, and the `prior` inherited from its parent levels."""

    def aggregate_votes(children: DataFrame, *keys: str) -> DataFrame:
        votes = _elementwise_sum("votes", len(classes)).alias("votes")
        return materialize(
            children.groupBy(*keys).agg(votes, F.count("*").alias("members"))
        )

    def inherit_prior(
        children: DataFrame, key: str, parents: DataFrame, parent_key: str
    ) -> DataFrame:
        renamed = children.withColumnsRenamed(
            {"votes": "own", "members": "own_members"}
        )
        joined = skew_join(renamed, parents, parent_key, by=key)
        prior = _smooth_leave_one_out("votes", "own", F.col("prior"))
        with_prior = joined.select(key, "own", "own_members", prior)
        return with_prior.toDF(key, "votes", "members", "prior")

    hosts = aggregate_votes(
        votes_df.withColumnRenamed("vote", "votes"), "suffix", "domain", "host"
    )
    domains = aggregate_votes(hosts, "suffix", "domain")
    suffixes = aggregate_votes(domains, "suffix")
    global_votes = (
        np.array(suffixes.agg(_elementwise_sum("votes", len(classes))).first()[0]) + 1
    )
    tld = F.substring_index("suffix", ".", -1)
    odds = [
        F.when(
            tld.isin(COUNTRY_SUFFIXES.get(language, "").split()), SUFFIX_ODDS
        ).otherwise(1.0)
        for language in classes
    ]
    suffix_prior = _l1_normalize(
        F.zip_with(F.array(*odds), F.lit(global_votes), lambda a, b: a * b)
    )
    domains = inherit_prior(
        domains, "domain", suffixes.withColumn("prior", suffix_prior), "suffix"
    )
    return inherit_prior(hosts, "host", domains, "domain")


def _compute_declared_likelihoods(votes_df: DataFrame, num_classes: int) -> Column:
    """Estimate P(declared language | language) for each language, given the row's declaration."""
    prior_odds = np.ones((num_classes, num_classes)) + (DECLARED_ODDS - 1) * np.eye(
        num_classes
    )
    counts = SMOOTHING_VOTES * prior_odds / prior_odds.sum(axis=0)
    declared_df = votes_df.filter(F.col("declared").isNotNull())
    for declared, votes in (
        declared_df.groupBy("declared")
        .agg(_elementwise_sum("vote", num_classes))
        .collect()
    ):
        counts[declared] += votes
    likelihoods = np.vstack([counts / counts.sum(axis=0), np.ones(num_classes)])
    row_idx = F.coalesce("declared", F.lit(num_classes)).cast("int")
    return F.slice(F.lit(likelihoods.ravel()), row_idx * num_classes + 1, num_classes)


def _smooth_leave_one_out(
    group_votes_col: str, member_votes_col: str, parent_prior: Column
) -> Column:
    """Return a group's distribution without one member's votes, smoothed towards `parent_prior`."""
    other_votes = F.zip_with(
        group_votes_col,
        member_votes_col,
        lambda total, member: F.greatest(total - member, F.lit(0.0)),
    )
    return _l1_normalize(
        F.zip_with(other_votes, parent_prior, lambda n, p: n + SMOOTHING_VOTES * p)
    )


def _elementwise_sum(vector_col: str, size: int) -> Column:
    return F.array(
        *(F.coalesce(F.sum(F.col(vector_col)[i]), F.lit(0.0)) for i in range(size))
    )


def _scale_vector(vector: Column, factor: Column) -> Column:
    return bind_once(
        factor, lambda scale: F.transform(vector, lambda value: value * scale)
    )


def _l1_normalize(weights: Column) -> Column:
    return bind_once(
        weights,
        lambda w: _scale_vector(
            w, 1 / F.aggregate(w, F.lit(0.0), lambda acc, x: acc + x)
        ),
    )


def _softmax(logits: Column) -> Column:
    weights = bind_once(
        F.array_max(logits),
        lambda max_logit: F.transform(logits, lambda x: F.exp(x - max_logit)),
    )
    return _l1_normalize(weights)
