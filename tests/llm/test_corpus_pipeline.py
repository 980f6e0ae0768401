import pytest

import corpus_pipeline
from morrowatt.sources.scratch import materialize
from tests.llm.support import (
    make_prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Dummy key for testing; not a real credential.
FAKE_SECRET = "q7ZxK2mVw9RjT4bYc8LpX3nH"
FOOTER = make_prose(8, 1)
STORY = make_prose(300, 2)
LONG = make_prose(320_000, 3)
TEXTS = {
    1: f"{make_prose(60, 4)}\n{FOOTER}",
    2: f"{make_prose(60, 5)}\n{FOOTER}",
    3: FOOTER,
    4: STORY,
    5: f"{STORY} bade",
    6: f"{make_prose(60, 6)} {FAKE_SECRET}",
    7: "совсем другой язык, которого никто здесь не знает",
    8: None,
    9: "",
    10: LONG,
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows = [
        (doc_id, text, "en" if doc_id < 7 else None, None, text and len(text) or 0)
        for doc_id, text in [*TEXTS.items(), (1, TEXTS[1])]
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "dropped", "kept", "language", "secrets"
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_chained_stages_filter_and_clean_documents(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus))
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [1, 1, 2, 3, 4, 5, 6, 10],
        [1, 1, 2, 4, 5, 6, 10],
        [1, 1, 2, 4, 6, 10],
        [1, 1, 2, 4, 6, 10],
    ]
    expected_texts = {
        1: TEXTS[1],
        2: make_prose(60, 5),
        4: STORY,
        6: f"{make_prose(60, 6)} [SECRET]",
        10: LONG,
    }
    expected = {
        (doc_id, text, len(text), "foreign") for doc_id, text in expected_texts.items()
    }
    assert (
        set(collect_sorted_tuples(docs_df, "doc_id", "text", "n_chars", "dropped"))
        == expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_later_stages_keep_null_and_empty_texts(spark, corpus, name, stage):
    rows = [
        (1, None, None, None, None),
        (2, "", None, None, 0),
        (None, "bade", None, None, None),
    ]
    result_df = stage(spark, make_df(spark, DOCUMENTS_SCHEMA, rows), corpus)
    assert collect_sorted_tuples(result_df, "doc_id") == [(1,), (2,), (None,)]


def test_pipeline_retains_most_sample_documents(spark, tiny_dir):
    packed_doc_count = (
        corpus_pipeline.run(spark, tiny_dir).select("doc_id").distinct().count()
    )
    assert (
        0.75
        < packed_doc_count / spark.read.parquet(f"{tiny_dir}/documents.parquet").count()
        < 1
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
