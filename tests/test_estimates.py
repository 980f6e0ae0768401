"""Tests that compare sketch-based approximate reports with exact ranks and counts."""

import numpy as np
import pytest

from morrowatt.operators.audits import estimate_distinct_hours
from morrowatt.queries import accuracy, accuracy_sql, audits, patterns, shared_sql
from morrowatt.sources.inputs import Inputs
from tests.support import connect_duckdb, to_pandas


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(values, estimate, quantile, tolerance):
    min_rank = np.sum(values < estimate) + 1
    max_rank = np.sum(values <= estimate)
    max_rank_error = tolerance * len(values) + 1
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert (
        min_rank - max_rank_error <= quantile * len(values) <= max_rank + max_rank_error
    )


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    estimates = to_pandas(
        audits.approx_distinct_hours(spark, folder), "file_year"
    ).to_numpy()
    exact_result = connect_duckdb(folder).sql(
        "SELECT file_year, count(*), count(DISTINCT load_area),"
        " count(DISTINCT (load_area, datetime_beginning_utc)) FROM metered_load"
        " GROUP BY 1 ORDER BY 1"
    )
    exact_counts = np.array(exact_result.fetchall())
    assert np.array_equal(estimates[:, :2], exact_counts[:, :2])
    np.testing.assert_allclose(estimates[:, 2:], exact_counts[:, 2:], rtol=0.05)


def test_distinct_estimates_are_unaffected_by_duplicates_and_row_order(
    spark, sample_dir
):
    readings_df = Inputs(spark, sample_dir).table("metered_load")
    baseline, with_duplicates = (
        sorted(estimate_distinct_hours(df).drop("row_count").collect())
        for df in (readings_df, readings_df.union(readings_df).repartition(7))
    )
    assert baseline == with_duplicates


def test_approx_load_quantiles_are_within_rank_tolerance(spark, folder):
    quantiles_pdf = to_pandas(patterns.approx_load_quantiles(spark, folder))
    load_sql = f"SELECT *, year({shared_sql.LOCAL_TS}) AS year FROM ({shared_sql.METERED_HOURS})"
    load_by_area_year = (
        connect_duckdb(folder).sql(load_sql).df().groupby(["load_area", "year"])["mw"]
    )
    assert len(quantiles_pdf) == 7 * load_by_area_year.ngroups
    for row in quantiles_pdf.itertuples():
        values = load_by_area_year.get_group((row.load_area, row.local_year))
        assert row.hours == len(values)
        assert_near_rank(values, row.approx_mw, row.pct / 100, 0.005)


def test_approx_error_bands_are_within_rank_tolerance(spark, folder):
    bands_pdf = to_pandas(accuracy.approx_error_bands(spark, folder))
    scored_pdf = (
        connect_duckdb(folder)
        .sql(accuracy_sql.SCORED_FORECASTS)
        .filter("predicted_mw > 0")
        .df()
    )
    scored_pdf["miss"] = (scored_pdf["mw"] - scored_pdf["predicted_mw"]) / scored_pdf[
        "predicted_mw"
    ]
    error_groups = scored_pdf.groupby(["forecaster", "hour"])["miss"]
    assert len(bands_pdf) == error_groups.ngroups
    for band in bands_pdf.itertuples():
        values = error_groups.get_group((band.forecaster, band.hour))
        assert band.pairs == len(values)
        for estimate, quantile in ((band.p05, 0.05), (band.p50, 0.5), (band.p95, 0.95)):
            assert_near_rank(values, estimate, quantile, 0.01)
