import pytest
from pyspark.sql import functions as F

from morrowatt.llm.language import extract_declared_language, identify_languages
from morrowatt.llm.queries import corpus_languages, read_table
from morrowatt.llm.trigrams import fit_trigram_model
from tests.llm.support import (
    make_documents,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)
from tests.support import make_df

# Two synthetic languages related by letter substitution, so their one shared word is equally
# likely in both.
LETTER_SUBSTITUTION = str.maketrans("bdfaei", "klmouy")
FIRST = " ".join(words(300, 1, "ba de fi"))
SECOND_LANGUAGE_TEXT = FIRST.translate(LETTER_SUBSTITUTION)
SHARED_TEXT = "stst"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        ("de", f"{FIRST} {SHARED_TEXT}"),
        ("fr", f"{SECOND_LANGUAGE_TEXT} {SHARED_TEXT}"),
    ]
    training_rows += [(None, "x"), ("es", None)]
    return fit_trigram_model(make_df(spark, "lang string, text string", training_rows))


@pytest.fixture(scope="module")
def verdicts(spark, model):
    cases = [
        *[("crowd", FIRST, "https://www.one.com/a", "de")] * 150,
        *[("crowd", SECOND_LANGUAGE_TEXT, "https://two.com/a", "fr")] * 150,
        ("host", SHARED_TEXT, "HTTP://user@WWW.one.com:80/b", None),
        ("domain", SHARED_TEXT, "http://new.two.com/", None),
        ("suffix", SHARED_TEXT, "http://unseen.fr/", None),
        ("two-part suffix", SHARED_TEXT, "http://shop.unseen.co.at/", None),
        ("declared", SHARED_TEXT, "http://unseen.org/", "FR-ca"),
        ("text wins", SECOND_LANGUAGE_TEXT, "https://www.one.com/c", "de"),
        ("tie", SHARED_TEXT, None, None),
        ("long", FIRST * 1500, "not an address", "??"),
        (
            "foreign",
            "совсем другой язык, которого никто здесь не знает",
            "http://two.com/",
            "fr",
        ),
        ("null", None, "https://two.com/", "fr"),
        ("empty", "", None, None),
        ("digits", "12 + 34", None, ""),
    ]
    df = make_df(spark, "name string, text string, url string, tag string", cases)
    df = with_conflicting_columns(df, "host", "language", "ids", "vote")
    predictions = identify_languages(df, model, ["name"], "url", "tag").collect()
    assert len(predictions) == len(cases)
    return {row["name"]: row for row in predictions}


@pytest.mark.parametrize(
    ("case", "language"),
    [
        ("host", "de"),
        ("domain", "fr"),
        ("suffix", "fr"),
        ("two-part suffix", "de"),
        ("declared", "fr"),
        ("text wins", "fr"),
        ("long", "de"),
    ],
)
def test_each_signal_can_determine_language(verdicts, case, language):
    assert (verdicts[case].language, verdicts[case].accepted) == (language, True)


def test_tied_prediction_is_not_accepted(verdicts):
    assert verdicts["tie"].probability == pytest.approx(0.5, abs=0.05)
    assert verdicts["tie"].text_language == "de" and not verdicts["tie"].accepted


@pytest.mark.parametrize("case", ["foreign", "null", "empty", "digits"])
def test_unrecognized_text_is_undetermined(verdicts, case):
    assert (verdicts[case].language, verdicts[case].accepted) == ("und", False)


def test_extracts_declared_language_from_html(spark):
    pages = [
        "<HTML class=x LANG='pt-BR'>",
        '<html><meta http-equiv="Content-Language" content="de">',
        '<html><p lang="fr">',
        None,
    ]
    declared_df = make_documents(spark, pages).withColumn(
        "text", extract_declared_language("text")
    )
    assert [tag for _, tag in collect_sorted_tuples(declared_df)] == [
        "pt",
        "de",
        None,
        None,
    ]


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert identify_languages(make_documents(spark, []), model).isEmpty()
    empty_model = fit_trigram_model(make_df(spark, "lang string, text string", []))
    assert collect_sorted_tuples(
        identify_languages(make_documents(spark, [FIRST]), empty_model), "language"
    ) == [("und",)]


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents").dropna()
    model = fit_trigram_model(docs_df.filter("doc_id % 2 = 0"), samples_per_language=40)
    predictions_df = identify_languages(
        docs_df.filter("doc_id % 2 = 1"), model, ["lang"], address="source"
    )
    assert (
        predictions_df.selectExpr("avg(int(accepted AND language = lang))").first()[0]
        >= 0.97
    )


def test_assigns_language_to_every_sample_document_and_page(spark, tiny_dir):
    predictions_df = corpus_languages(spark, tiny_dir)
    pages_df = read_table(spark, tiny_dir, "pages")
    assert (
        predictions_df.count()
        == pages_df.count() + read_table(spark, tiny_dir, "documents").count()
    )
    matches_declared = (F.col("language") == extract_declared_language("html")).cast(
        "int"
    )
    assert (
        predictions_df.join(pages_df, "page_id").agg(F.avg(matches_declared)).first()[0]
        >= 0.95
    )
