"""Character-level Markov models of random strings and ordinary identifiers, as Spark expressions."""

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.llm.joins import bounded_sample

ALPHABET = string.ascii_letters + string.digits + "+/_-="
# State 0 represents both the start of a string and any character outside the alphabet.
NUM_STATES = len(ALPHABET) + 1
SAMPLE_DOCUMENTS = 500
GENERATED_SAMPLES = 12_000
# Probability mass that each chain spreads uniformly to account for unseen transitions.
_SMOOTHING = 0.05

# Character sets commonly used for keys and tokens.
_KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.digits + "abcdef",
)
# Words commonly found in source code identifiers and URLs.
_CODE_WORDS = """
abstract access account adapter address application array async attribute authentication backup
buffer builder cache callback category change check child class client column command component
config connection container context controller count create current customer database default
delete description display document download element engine environment error event exception
execute factory field file filter find format function generate get global group handler header
helper identifier image index initialize input instance interface invalid item java json key
language layout length library link list listener load local logger manager mapping max memory
message method model module name network node notification number object option output package
parameter parse password path payment player policy position process product project property
provider public query queue reader record register remove repository request resource response
result retry schema search security server service session set settings size source start state
status storage stream string support system table target template test thread timeout token type
update user utils validate value version view widget window with worker wrapper write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio (random string vs. identifier) of each state transition."""

    log_ratios: tuple[float, ...]

    def evidence(self, value: Column) -> Column:
        """Return the log-likelihood ratio of a string; positive values suggest it is random."""
        log_ratios = F.lit(np.array(self.log_ratios))
        initial = F.struct(F.lit(0).alias("state"), F.lit(0.0).alias("total"))

        def add_transition(acc: Column, state: Column) -> Column:
            total = acc["total"] + log_ratios[acc["state"] * NUM_STATES + state]
            return F.struct(state.alias("state"), total.alias("total"))

        return F.aggregate(_encode_states(value), initial, add_transition)["total"]


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit the model on transition counts from labelled samples (`value`, `is_random`), ignoring nulls."""
    states_df = samples.dropna(subset=["value", "is_random"]).select(
        "is_random", _encode_states(F.col("value")).alias("states")
    )
    transitions = F.transform(
        "states",
        lambda state, i: F.coalesce(F.get("states", i - 1), F.lit(0)) * NUM_STATES
        + state,
    )
    grouped = states_df.select(
        "is_random", F.explode(transitions).alias("step")
    ).groupBy("is_random", "step")
    counts, state_totals = Counter(), Counter()
    for is_random, transition, count in grouped.count().collect():
        counts[is_random, transition] = count
        state_totals[is_random, transition // NUM_STATES] += count

    def smoothed_prob(is_random: bool, transition: int) -> float:
        prob = (counts[is_random, transition] + 1 / NUM_STATES) / (
            state_totals[is_random, transition // NUM_STATES] + 1
        )
        return (1 - _SMOOTHING) * prob + _SMOOTHING / NUM_STATES

    ratios = (
        smoothed_prob(True, transition) / smoothed_prob(False, transition)
        for transition in range(NUM_STATES**2)
    )
    return RandomnessModel(tuple(round(math.log(ratio), 3) for ratio in ratios))


def build_training_samples(
    documents: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    generated: int = GENERATED_SAMPLES,
) -> DataFrame:
    """Build synthetic training samples for a corpus with no labelled secrets.

    The positive samples are `generated` random keys. The negative samples are identifiers in common
    naming styles, built from programming terms and from the words of at most `max_documents` texts.
    """
    spark = documents.sparkSession
    texts = bounded_sample(documents.select("text").dropna(), max_documents)
    phrases = F.regexp_extract_all(
        "text", F.lit(r"\b[A-Za-z][a-z]*+ [a-z]++ [a-z]++\b"), 0
    )
    corpus_phrases = texts.select(F.explode(phrases).alias("phrase"))
    vocabulary = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    sampled_words = (
        vocabulary[_hash_to_index(len(_CODE_WORDS), "id", F.lit(i))] for i in range(3)
    )
    code_phrases = spark.range(generated).select(
        F.concat_ws(" ", *sampled_words).alias("phrase")
    )
    identifiers = corpus_phrases.union(code_phrases).select(
        _format_identifier(F.lower("phrase")).alias("value"),
        F.lit(False).alias("is_random"),
    )
    return identifiers.union(_generate_random_keys(spark, generated))


def _generate_random_keys(spark: SparkSession, count: int) -> DataFrame:
    alphabet = F.lit(list(_KEY_ALPHABETS))[_hash_to_index(len(_KEY_ALPHABETS), "id")]
    characters = F.transform(
        F.sequence(F.lit(1), F.lit(32)),
        lambda position: F.substr(
            alphabet, _hash_to_index(F.length(alphabet), "id", position) + 1, F.lit(1)
        ),
    )
    return spark.range(count).select(F.array_join(characters, ""), F.lit(True))


def _format_identifier(phrase: Column) -> Column:
    """Format a lowercase phrase as a name, path or numeric id, choosing the style by its hash."""

    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    def hash_to_number(digits: int) -> Column:
        return _hash_to_index(10**digits, phrase, F.lit(digits)).cast("string")

    pascal_case = join_words(F.initcap(phrase), "")
    styles = [
        pascal_case,
        F.concat(F.left(phrase, F.lit(1)), F.substr(pascal_case, F.lit(2))),
        F.concat(pascal_case, hash_to_number(2)),
        join_words(F.upper(phrase), "_"),
        join_words(F.initcap(phrase), "-"),
        *(join_words(phrase, separator) for separator in ("", "_", "-", "/")),
        F.concat_ws("_", join_words(phrase, "_"), hash_to_number(4)),
        F.concat_ws("/", hash_to_number(4), join_words(phrase, "-")),
        F.concat_ws("-", hash_to_number(4), hash_to_number(2), hash_to_number(8)),
    ]
    return F.elt(_hash_to_index(len(styles), phrase) + 1, *styles)


def _hash_to_index(num_choices: int | Column, *seeds: str | Column) -> Column:
    return F.pmod(F.xxhash64(*seeds), F.lit(num_choices)).cast("int")


def _encode_states(value: Column) -> Column:
    return F.transform(
        F.split(value, ""), lambda character: F.position(character, F.lit(ALPHABET))
    )
