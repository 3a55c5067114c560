"""Profiling jobs over the current valid records of the store.

Each job reads the store and the data dictionary from a data folder and
returns a small aggregate table: level counts and shares, rates by level,
numeric summaries, kernel densities, correlations and quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.operators import profiling as P
from outcomelab.plans.store import CURRENT_VALID_SQL, current_valid_rows, load_dictionary, store_log, valid_current
from outcomelab.session import materialize
from outcomelab.spec import SURVEY

S = SURVEY
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _current(spark: SparkSession, data_dir: str):
    d = load_dictionary(spark, data_dir)
    return d, valid_current(store_log(spark, data_dir), d)


def class_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of current valid records, and of each outcome class."""
    return P.class_counts(current_valid_rows(spark, data_dir), S)


def category_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of each level of every categorical predictor and the label."""
    return P.category_share(current_valid_rows(spark, data_dir), [*S.categorical, S.label], S)


def distinct_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels present in each categorical column and the label."""
    counts = P.level_counts(current_valid_rows(spark, data_dir), [*S.categorical, S.label], S)
    return counts.select("feature", "category")


def category_by_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each level split by outcome class, for the charted predictors."""
    counts = P.level_counts(current_valid_rows(spark, data_dir), S.charted, S)
    return counts.select("feature", "category", "n_negative", "n_positive")


def relabel_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category shares with long level names replaced by short display names."""
    d, rows = _current(spark, data_dir)
    return P.relabel(P.category_share(rows, [*S.categorical, S.label], S), d)


def level_positive_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of positive outcomes for each level of each categorical predictor."""
    c = P.level_counts(current_valid_rows(spark, data_dir), S.categorical, S)
    return c.select("feature", "category", "n", "n_positive",
                    P.positive_rate(F.col("n_positive"), F.col("n")).alias("positive_rate"))


def age_band_positive_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive rate by age band, with the band's representative age."""
    d, rows = _current(spark, data_dir)
    lab = F.col(S.label)
    agg = rows.groupBy(S.age_band).agg(F.count("*").alias("n"), F.count_if(lab == S.positive).alias("n_positive"))
    return agg.select(S.age_band, d.age_of(F.col(S.age_band)).alias("age"), "n", "n_positive",
                      P.positive_rate(F.col("n_positive"), F.col("n")).alias("positive_rate"))


def band_midpoint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's age band decoded to its representative age."""
    d, rows = _current(spark, data_dir)
    return rows.select(S.key, d.age_of(F.col(S.age_band)).alias("age"))


def ordinal_recode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column as a number so that all columns can be correlated."""
    d, rows = _current(spark, data_dir)
    return P.ordinal_recode(rows, d, S)


def filter_class_job(spark: SparkSession, data_dir: str, value: str = "Yes") -> DataFrame:
    """Current valid records of one outcome class."""
    return current_valid_rows(spark, data_dir).where(F.col(S.label) == value)


def numeric_summary_by_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread and range of each numeric column per class and overall."""
    d, rows = _current(spark, data_dir)
    return P.numeric_summary(P.with_age(rows, d, S), S.density_features, S)


def density_by_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each numeric column per class and overall."""
    d, rows = _current(spark, data_dir)
    return P.density_by_cohort(P.with_age(rows, d, S), S.density_features, S)


def density_binned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel densities on the same grid, approximated by linear binning."""
    d, rows = _current(spark, data_dir)
    values = P.with_age(rows, d, S).select(S.label, *S.density_features)
    return P.density_binned(materialize(values, "density-values"), S.density_features, S)  # read for the grid and for the bins


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of recoded columns."""
    d, rows = _current(spark, data_dir)
    recoded = P.ordinal_recode(rows, d, S)
    return P.correlation(recoded, [c for c in recoded.columns if c != S.key])


def approx_numeric_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of each numeric answer per class and overall."""
    return P.approx_quantiles(current_valid_rows(spark, data_dir), S.numeric, S, QUANTILES)


# ----- reference SQL (DuckDB) ----------------------------------------------------

_CUR = f"WITH cur AS ({CURRENT_VALID_SQL})"
_ALL_CAT = [*S.categorical, S.label]


def _long(features, extra=""):
    parts = [f"SELECT '{f}' AS feature, {f} AS category{extra} FROM cur" for f in features]
    return " UNION ALL ".join(parts)


CLASS_COUNTS_SQL = f"""{_CUR}
SELECT count(*)::BIGINT AS n_rows, count_if(heartdisease = 'Yes')::BIGINT AS n_positive,
       count_if(heartdisease = 'No')::BIGINT AS n_negative FROM cur"""

CATEGORY_SHARE_SQL = f"""{_CUR}
SELECT feature, category, count(*)::BIGINT AS n,
       100.0 * count(*) / (SELECT count(*) FROM cur) AS pct
FROM ({_long(_ALL_CAT)}) GROUP BY feature, category"""

DISTINCT_LEVELS_SQL = f"""{_CUR}
SELECT DISTINCT feature, category FROM ({_long(_ALL_CAT)})"""

CATEGORY_BY_LABEL_SQL = f"""{_CUR}
SELECT feature, category, count_if(heartdisease = 'No')::BIGINT AS n_negative,
       count_if(heartdisease = 'Yes')::BIGINT AS n_positive
FROM ({_long(S.charted, ', heartdisease')}) GROUP BY feature, category"""

RELABEL_CATEGORIES_SQL = f"""{_CUR}
SELECT s.feature, coalesce(d.short_label, s.category) AS category, s.n, s.pct FROM (
  SELECT feature, category, count(*)::BIGINT AS n, 100.0 * count(*) / (SELECT count(*) FROM cur) AS pct
  FROM ({_long(_ALL_CAT)}) GROUP BY feature, category) s
LEFT JOIN field_domains d ON d.field = s.feature AND d.level = s.category"""

LEVEL_POSITIVE_RATE_SQL = f"""{_CUR}
SELECT feature, category, count(*)::BIGINT AS n, count_if(heartdisease = 'Yes')::BIGINT AS n_positive,
       count_if(heartdisease = 'Yes') / count(*) AS positive_rate
FROM ({_long(S.categorical, ', heartdisease')}) GROUP BY feature, category"""

AGE_BAND_POSITIVE_RATE_SQL = f"""{_CUR}
SELECT c.agecategory, d.age_midpoint::INT AS age, count(*)::BIGINT AS n,
       count_if(heartdisease = 'Yes')::BIGINT AS n_positive, count_if(heartdisease = 'Yes') / count(*) AS positive_rate
FROM cur c JOIN field_domains d ON d.field = 'agecategory' AND d.level = c.agecategory
GROUP BY c.agecategory, d.age_midpoint"""

BAND_MIDPOINT_SQL = f"""{_CUR}
SELECT c.id, d.age_midpoint::INT AS age FROM cur c
JOIN field_domains d ON d.field = 'agecategory' AND d.level = c.agecategory"""

_ORD_COLS = ", ".join(
    (f"{c}::DOUBLE AS {c}" if c in S.numeric else
     f"(SELECT d.ordinal_code FROM field_domains d WHERE d.field = '{c}' AND d.level = cur.{c})::DOUBLE AS {c}")
    for c in S.value_columns if c != S.age_band)

ORDINAL_RECODE_SQL = f"""{_CUR}
SELECT id, {_ORD_COLS},
  (SELECT d.age_midpoint FROM field_domains d WHERE d.field = 'agecategory' AND d.level = cur.agecategory)::DOUBLE AS age
FROM cur"""

FILTER_CLASS_SQL = f"""{_CUR}
SELECT * FROM cur WHERE heartdisease = 'Yes'"""

_AGE_CUR = f"""{_CUR}, cura AS (
  SELECT cur.*, (SELECT d.age_midpoint FROM field_domains d
                 WHERE d.field = 'agecategory' AND d.level = cur.agecategory)::DOUBLE AS age FROM cur),
nl AS ({' UNION ALL '.join(f"SELECT '{f}' AS feature, heartdisease AS lab, {f}::DOUBLE AS v FROM cura" for f in S.density_features)}),
coh AS (SELECT feature, lab AS cohort, v FROM nl UNION ALL SELECT feature, 'Total' AS cohort, v FROM nl)"""

NUMERIC_SUMMARY_BY_LABEL_SQL = f"""{_AGE_CUR}
SELECT feature, cohort, count(v)::BIGINT AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM coh GROUP BY feature, cohort"""

DENSITY_BY_LABEL_SQL = f"""{_AGE_CUR},
g AS (SELECT feature, cohort, count(*) AS n, min(v) AS lo, max(v) AS hi,
             stddev_samp(v) * pow(count(*), -0.2) AS h
      FROM coh GROUP BY feature, cohort HAVING count(*) >= 2 AND stddev_samp(v) > 0),
pts AS (SELECT g.*, i AS grid_index, g.lo - 3 * g.h + i * (g.hi - g.lo + 6 * g.h) / 199 AS x
        FROM g, range(200) t(i))
SELECT p.feature, p.cohort, p.grid_index::INT AS grid_index, p.x,
       sum(exp(-pow((p.x - c.v) / p.h, 2) / 2)) / (p.n * p.h * sqrt(2 * pi())) AS density
FROM pts p JOIN coh c ON c.feature = p.feature AND c.cohort = p.cohort
GROUP BY p.feature, p.cohort, p.grid_index, p.x, p.n, p.h"""

_CORR_COLS = [c for c in S.value_columns if c != S.age_band] + [S.age]

CORRELATION_MATRIX_SQL = f"""WITH r AS ({ORDINAL_RECODE_SQL}),
pairs AS ({' UNION ALL '.join(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, corr({a}, {b}) AS r, var_samp({a}) AS va, var_samp({b}) AS vb FROM r" for a in _CORR_COLS for b in _CORR_COLS)})
SELECT feature_a, feature_b,
       CASE WHEN va > 0 AND vb > 0 THEN (CASE WHEN feature_a = feature_b THEN 1.0 ELSE r END) END AS r
FROM pairs"""
