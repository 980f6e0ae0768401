"""Tests for secret detection and masking. All keys and passwords here are fake."""

import random
import re
import string
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from morrowatt.llm.queries import read_table, secret_report
from morrowatt.llm.secret_model import fit_randomness_model, build_training_samples
from morrowatt.llm.secret_scan import MASK, PATTERN_KINDS, find_secrets, mask_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import make_df

FAKE_SECRET = "q7ZxK2mVw9RjT4bYc8LpX3nH"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def model(spark, tiny_dir):
    return fit_randomness_model(
        build_training_samples(read_table(spark, tiny_dir, "documents"))
    )


def find_pattern_spans(text):
    rules = [
        (ASSIGNMENT_PATTERN, 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    matches = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(PATTERN_KINDS[kind], start, end) for start, kind, end in matches]


def collect_secret_spans(spark, model, texts):
    secrets_df = find_secrets(
        with_conflicting_columns(make_documents(spark, texts), "secrets", "kind"), model
    )
    return [
        list(map(tuple, spans))
        for _, spans in collect_sorted_tuples(secrets_df, "doc_id", "secrets")
    ]


def test_pattern_spans_match_reference_regex_scan(spark, model):
    parts = [
        "Token",
        "API_KEY",
        "secret",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é",
        "🙂",
        "AKIA",
    ]
    parts += ["ABCDEFG1", "0123abcd", "x"]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=150)) for _ in range(300)),
    ]
    texts += ["token: secret = abcdefghijklmnop", "é0123456789abcdef " * 20_000]
    actual = [
        [s for s in spans if s[0] != "random"]
        for spans in collect_secret_spans(spark, model, texts)
    ]
    assert actual == [find_pattern_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(PATTERN_KINDS)


def test_detects_held_out_keys_and_ignores_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "_-")
    ]
    keys = [
        "".join(rng.choices(alphabets[n % 3], k=rng.randint(20, 44)))
        for n in range(300)
    ]
    actual = collect_secret_spans(spark, model, [f"🙂 use {key}." for key in keys])
    assert (
        sum(spans == [("random", 6, 6 + len(key))] for spans, key in zip(actual, keys))
        >= 294
    )

    identifiers = {
        name for obj in (F, pytest, re, spark, spark.range(0)) for name in dir(obj)
    }
    identifiers = sorted(name for name in identifiers if len(name) >= 16)
    assert len(identifiers) > 80 and sum(
        map(bool, collect_secret_spans(spark, model, identifiers))
    ) <= 0.03 * len(identifiers)


def test_model_scores_reflect_training_labels(spark):
    labelled_rows = [
        ("abababab", True),
        ("aabbaabb", False),
        (None, True),
        ("zz", None),
        ("", False),
    ]
    model = fit_randomness_model(
        make_df(spark, "value string, is_random boolean", labelled_rows)
    )
    scores_df = spark.range(1).select(
        *(model.evidence(F.lit(text)) for text in ("ababab", "aaabbb"))
    )
    alternating_score, repeated_score = scores_df.first()
    assert alternating_score > 0 > repeated_score


def test_masks_all_secrets_and_preserves_other_text(spark, model):
    clean_text = make_prose(300_000, 1)
    cases = {
        None: None,
        "": "",
        FAKE_SECRET: MASK,
        f"🙂 {FAKE_SECRET}\ufeff and token='{FAKE_SECRET}' é ": f"🙂 {MASK}\ufeff and {MASK}' é ",
        "secret=0123456789abcdef.tail, ok": f"{MASK}, ok",
        f"{clean_text} {FAKE_SECRET}": f"{clean_text} {MASK}",
        f"é {FAKE_SECRET} " * 600: f"é {MASK} " * 600,
    }
    masked_df = mask_secrets(
        with_conflicting_columns(make_documents(spark, cases), "secrets"), model
    )
    expected = [(doc_id, text, "foreign") for doc_id, text in enumerate(cases.values())]
    assert collect_sorted_tuples(masked_df, "doc_id", "text", "secrets") == expected


def test_fits_usable_model_on_empty_corpus(spark):
    empty_df = make_documents(spark, [])
    model = fit_randomness_model(build_training_samples(empty_df, generated=2000))
    assert find_secrets(empty_df, model).isEmpty()
    assert collect_secret_spans(
        spark, model, [FAKE_SECRET, "defaultRequestHandler"]
    ) == [[("random", 0, 24)], []]


def test_sample_report_matches_reference_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        spans = find_pattern_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (serialized_spans.count(kind) for kind in PATTERN_KINDS)
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    report_df = secret_report(spark, sample_dir)
    assert collect_sorted_tuples(report_df.drop("spans")) == expected
    report_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
