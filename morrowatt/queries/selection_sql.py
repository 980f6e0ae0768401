"""DuckDB reference queries for the results in `selection` that do not require a fitted model."""

from morrowatt.columns import CANDIDATE_LAGS, CATEGORICAL_INPUTS, NUMERIC_INPUTS
from morrowatt.queries.features_sql import CATEGORY_COLUMNS, TRAINING_FEATURES
from morrowatt.queries.hourly_sql import with_split
from morrowatt.queries.shared_sql import expand_template

_SPLIT_FEATURES = with_split(TRAINING_FEATURES)

SPLIT_SUMMARY = f"""
SELECT load_area, coalesce(max(span) <= 0, true) AS too_short,
       make_timestamp((max(earliest) // 100)::BIGINT) AS time_min,
       make_timestamp((max(train_end) FILTER (span > 0) // 100)::BIGINT) AS train_last,
       make_timestamp((max(val_end) FILTER (span > 0) // 100)::BIGINT) AS val_last,
       make_timestamp((max(latest) // 100)::BIGINT) AS time_max,
       168 AS gap_hours,
       {expand_template("count(*) FILTER (split = '{0}') AS rows_{0}", "train val test gap excluded".split())}
FROM ({_SPLIT_FEATURES}) GROUP BY load_area
"""

MODEL_INPUTS = f"""
SELECT load_area, ts, split, mw, {", ".join(NUMERIC_INPUTS)}, {CATEGORY_COLUMNS}
FROM ({_SPLIT_FEATURES}) WHERE split IN ('train', 'val', 'test')
"""

_TRAIN_ROWS = f"SELECT * FROM ({MODEL_INPUTS}) WHERE split = 'train'"

_Z_SCORE_TEMPLATE = """if(
    min({0}) OVER area = max({0}) OVER area, 0,
    ({0} - avg({0}) OVER area) / stddev_pop({0}) OVER area
) AS {0}"""

STANDARDIZED_LAGS = f"""
SELECT load_area, ts, {expand_template(_Z_SCORE_TEMPLATE, CANDIDATE_LAGS)}
FROM ({_TRAIN_ROWS}) WINDOW area AS (PARTITION BY load_area)
"""

TOP_CORRELATED_LAGS = f"""
SELECT load_area, (row_number() OVER (
           PARTITION BY load_area ORDER BY round(abs(correlation), 9) DESC NULLS LAST, lag_name
       ))::INT AS place, lag_name, correlation
FROM (
    SELECT load_area, lag_name,
           if(min(mw) < max(mw) AND min(value) < max(value), corr(value, mw), NULL) AS correlation
    FROM ({_TRAIN_ROWS}) UNPIVOT (value FOR lag_name IN ({", ".join(CANDIDATE_LAGS)}))
    GROUP BY 1, 2
)
QUALIFY place <= 2
"""

ENCODED_FEATURES = f"""
WITH cells AS (
    SELECT load_area, ts, split, unnest({CATEGORICAL_INPUTS}) AS name,
           unnest(range({len(CATEGORICAL_INPUTS)})) AS turn,
           unnest([{expand_template("{0}::INT", CATEGORICAL_INPUTS)}]) AS level
    FROM ({MODEL_INPUTS})
), indicators AS (
    SELECT *, (15 + row_number() OVER (area ORDER BY turn, level))::INT AS position,
           (16 + count(*) OVER area)::INT AS vector_size,
           name || '=' || if(name LIKE 'is%', ['False', 'True'][level + 1], level::TEXT) AS label
    FROM (SELECT DISTINCT load_area, name, turn, level FROM cells WHERE split = 'train')
    WINDOW area AS (PARTITION BY load_area)
)
SELECT load_area, ts, split, max(max(vector_size)) OVER (PARTITION BY load_area) AS vector_size,
       coalesce(list(position ORDER BY turn) FILTER (position IS NOT NULL), []) AS one_positions,
       coalesce(list(label ORDER BY turn) FILTER (position IS NOT NULL), []) AS one_names
FROM cells LEFT JOIN indicators USING (load_area, turn, level) GROUP BY 1, 2, 3
"""

NAIVE_BASELINE_RMSE = f"""
SELECT load_area, split, lag_hours, count(*) AS row_count, sqrt(avg((mw - guess) ** 2)) AS rmse
FROM (
    SELECT *, unnest([72, 168]) AS lag_hours, unnest([mw_lag_72, mw_lag_168]) AS guess
    FROM ({MODEL_INPUTS}) WHERE split <> 'train'
)
GROUP BY 1, 2, 3
"""
