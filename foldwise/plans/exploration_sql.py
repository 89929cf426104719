"""DuckDB reference queries that define the expected output of the exploration jobs."""

from foldwise.exams import CATEGORICAL, MEASUREMENT_COLUMNS, NUMERIC
from foldwise.plans.shared_sql import CLEAN_EXAMS_CTE, build_unpivot_subquery

_NUMERIC_VALUES_CTE = f"""{CLEAN_EXAMS_CTE},
numbers AS (
    SELECT *, list_position({list(NUMERIC)}, column_name) AS place
    FROM {build_unpivot_subquery("clean", NUMERIC, "exam_id, site_id, risk")} WHERE x IS NOT NULL)"""

_QUARTILE_AGGS = """quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
    quantile_cont(x, 0.75) AS q75"""
_SUMMARY_AGGS = f"""count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    {_QUARTILE_AGGS}, max(x) AS maximum"""
_BIN_INDEX_EXPR = "IF(lo = hi, 15, least(29, floor((x - lo) * 30 / (hi - lo))))::INT"
_KDE_EXPR = "sum(times * exp(-pow((grid_x - x) / h, 2) / 2)) / (n * h * sqrt(2 * pi()))"

_OUTLIER_FLAGS_CTE = f"""{_NUMERIC_VALUES_CTE},
fenced AS (
    SELECT *, CASE WHEN x < fence_lo - 1e-9 THEN 'low' WHEN x > fence_hi + 1e-9 THEN 'high' END side
    FROM numbers JOIN (
        SELECT column_name, count(*) AS n, {_QUARTILE_AGGS},
            q25 - 1.5 * (q75 - q25) AS fence_lo, q75 + 1.5 * (q75 - q25) AS fence_hi
        FROM numbers GROUP BY 1) USING (column_name))"""

COLUMN_SUMMARY_SQL = f"""
WITH {CLEAN_EXAMS_CTE}
SELECT column_name, {_SUMMARY_AGGS}
FROM unnest({list(MEASUREMENT_COLUMNS)}) listed(column_name)
LEFT JOIN {build_unpivot_subquery("clean", MEASUREMENT_COLUMNS)} USING (column_name) GROUP BY 1
"""

SITE_SUMMARY_SQL = f"""
WITH {CLEAN_EXAMS_CTE}
SELECT site_id, column_name, {_SUMMARY_AGGS} FROM {build_unpivot_subquery("clean", MEASUREMENT_COLUMNS, "site_id")} GROUP BY 1, 2
"""

HISTOGRAMS_SQL = f"""
WITH {_NUMERIC_VALUES_CTE},
ranges AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM numbers GROUP BY 1),
filled AS (
    SELECT column_name, {_BIN_INDEX_EXPR} AS bin, count(*) AS n
    FROM numbers JOIN ranges USING (column_name) GROUP BY 1, 2),
edges AS (
    SELECT column_name, unnest(range(30))::INT AS bin, IF(lo = hi, lo - 0.5, lo) AS origin,
        IF(lo = hi, 1, hi - lo) AS width
    FROM ranges)
SELECT column_name, bin, origin + bin * width / 30 AS bin_lo,
    origin + (bin + 1) * width / 30 AS bin_hi, coalesce(n, 0) AS n
FROM edges LEFT JOIN filled USING (column_name, bin)
"""

DENSITY_CURVES_SQL = f"""
WITH {_NUMERIC_VALUES_CTE},
grid AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS grid_x
    FROM (
        SELECT column_name, count(*) AS n, stddev_samp(x) * pow(n, -0.2) AS h,
            min(x) AS lo, max(x) AS hi
        FROM numbers GROUP BY 1 HAVING lo < hi), range(200) points(point_no))
SELECT column_name, point_no::INT AS point_no, grid_x,
    IF({_KDE_EXPR} < 1e-12, 0, {_KDE_EXPR}) AS density, density * n * (hi - lo) / 30 AS scaled_count
FROM grid JOIN (SELECT column_name, x, count(*) times FROM numbers GROUP BY ALL) USING (column_name)
GROUP BY column_name, point_no, grid_x, n, h, lo, hi
"""

CLASS_DENSITY_CURVES_SQL = f"""
WITH {_NUMERIC_VALUES_CTE},
classes AS (
    SELECT column_name, risk, sum(count(*)) OVER (PARTITION BY column_name) AS n,
        stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi
    FROM numbers WHERE risk IS NOT NULL GROUP BY 1, 2),
grid AS (
    SELECT *, lo - 3 * h + point_no * (hi - lo + 6 * h) / 199 AS grid_x
    FROM classes, range(200) points(point_no) WHERE lo < hi)
SELECT column_name, risk, point_no::INT AS point_no, grid_x,
    IF({_KDE_EXPR} < 1e-12, 0, {_KDE_EXPR}) AS density
FROM grid JOIN (SELECT column_name, risk, x, count(*) AS times FROM numbers GROUP BY ALL)
    USING (column_name, risk)
GROUP BY column_name, risk, point_no, grid_x, n, h
"""

BOX_PLOTS_SQL = f"""
WITH {_OUTLIER_FLAGS_CTE}
SELECT column_name, n, q25, q50, q75, fence_lo, fence_hi,
    least(q25, min(x) FILTER (side IS NULL)) AS whisker_lo,
    greatest(q75, max(x) FILTER (side IS NULL)) AS whisker_hi,
    count(*) FILTER (side = 'low') AS n_below, count(*) FILTER (side = 'high') AS n_above
FROM fenced GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

OUTLIERS_SQL = f"""
WITH {_OUTLIER_FLAGS_CTE}
SELECT exam_id, column_name, site_id, x AS measured, side FROM fenced WHERE side IS NOT NULL
"""

CODE_COUNTS_SQL = f"""
WITH {CLEAN_EXAMS_CTE}
SELECT column_name, x::INT AS code, count(*) AS n
FROM {build_unpivot_subquery("clean", CATEGORICAL)} WHERE x IS NOT NULL GROUP BY 1, 2
"""

CORRELATIONS_SQL = f"WITH {CLEAN_EXAMS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{x}' AS row_name, '{y}' AS column_name, count(*) AS n,
        IF(min({x}) < max({x}) AND min({y}) < max({y}), corr({x}, {y}), NULL) AS r,
        {row > column} AS lower_triangle
    FROM clean WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for row, x in enumerate(NUMERIC)
    for column, y in enumerate(NUMERIC)
)

PAIR_BINS_SQL = f"""
WITH {_NUMERIC_VALUES_CTE},
binned AS (
    SELECT *, {_BIN_INDEX_EXPR} AS bin FROM (
        SELECT *, min(x) OVER (PARTITION BY place) AS lo, max(x) OVER (PARTITION BY place) AS hi
        FROM numbers WHERE risk IS NOT NULL))
SELECT a.column_name AS x_column, b.column_name AS y_column, a.risk, a.bin AS x_bin,
    b.bin AS y_bin, count(*) AS n
FROM binned a JOIN binned b ON a.exam_id = b.exam_id AND a.place < b.place GROUP BY ALL
"""

COLUMN_DIGEST_SQL = f"""
WITH {_NUMERIC_VALUES_CTE},
shapes AS (
    SELECT column_name, count(*) AS n,
        IF(min(x) < max(x), avg(pow(d, 3)) / pow(avg(d * d), 1.5), NULL) AS skewness,
        IF(min(x) < max(x), avg(pow(d, 4)) / pow(avg(d * d), 2) - 3, NULL) AS kurtosis
    FROM (SELECT *, x - avg(x) OVER (PARTITION BY place) AS d FROM numbers) GROUP BY 1),
partners AS (
    SELECT column_name, row_name AS partner, r AS partner_r
    FROM ({CORRELATIONS_SQL}) WHERE row_name != column_name AND r IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY column_name
        ORDER BY abs(r) DESC, list_position({list(NUMERIC)}, row_name)) = 1)
SELECT column_name, shapes.n, fullest_bin_n, n_below + n_above AS outliers, skewness, kurtosis,
    partner, partner_r
FROM shapes
JOIN (SELECT column_name, max(n) AS fullest_bin_n FROM ({HISTOGRAMS_SQL}) GROUP BY 1)
    USING (column_name)
JOIN ({BOX_PLOTS_SQL}) USING (column_name)
LEFT JOIN partners USING (column_name)
"""
