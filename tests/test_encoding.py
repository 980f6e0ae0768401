import pytest

from morrowatt.models import encoding
from morrowatt.sources.scratch import materialize
from tests.support import collect_column, make_df

FEATURES_SCHEMA = "load_area string, ts int, temp double, mw_lag_72 double, hour int, is_holiday boolean"


@pytest.fixture(scope="module")
def rows(spark):
    records = [
        ("A", 0, 1.0, 2.0, 7, False),
        ("A", 1, 3.0, None, 23, False),
        ("A", 2, 5.0, 6.0, 9, True),
        ("A", 3, 7.0, 8.0, None, False),
    ]
    return materialize(make_df(spark, FEATURES_SCHEMA, records))


def test_input_selection_avoids_interpreted_lambdas(spark, rows, capsys):
    no_lags_df = make_df(
        spark, "load_area string, selected_lags array<string>", [("A", [])]
    )
    encoded_df = encoding.with_inputs(
        rows, materialize(encoding.fit_encoders(rows, no_lags_df))
    )
    encoded_df.explain()
    assert "lambda" not in capsys.readouterr().out.partition("Join")[0]
    assert collect_column(encoded_df, "inputs") == [
        [1, 7, 0],
        [3, 23, 0],
        [5, 9, 1],
        [7, None, 0],
    ]


def test_only_one_hot_encoding_uses_interpreted_transform(rows, capsys):
    encoded_df = encoding.with_feature_vector(
        rows, encoding.fit_encoders(rows.filter("ts < 2"))
    )
    encoded_df.explain()
    assert capsys.readouterr().out.partition("Join")[0].count("transform(") == 1
    assert collect_column(encoded_df, "vector") == [
        [1, 2, 1, 0, 1],
        [3, None, 0, 1, 1],
        [5, 6, 0, 0, 0],
        [7, 8, None, None, 1],
    ]
    assert collect_column(encoded_df, "one_positions") == [[2, 4], [3, 4], [], [4]]
    assert collect_column(encoded_df, "one_names")[1:3] == [
        ["hour=23", "is_holiday=False"],
        [],
    ]
