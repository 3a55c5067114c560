"""The keyed store and its current, valid records.

``current_valid_rows`` is the input of every profiling, training and
evaluation job: the store's append log resolved to the latest write per id,
restricted to records whose answers all pass the data dictionary, with text
answers in dictionary spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.operators.dictionary import Dictionary, accepted_canonical, validate
from outcomelab.operators.upsert import upsert_latest
from outcomelab.session import read_table
from outcomelab.spec import SURVEY, SurveySpec


def load_dictionary(spark: SparkSession, data_dir: str, spec: SurveySpec = SURVEY) -> Dictionary:
    return Dictionary.from_table(read_table(spark, data_dir, "field_domains"), spec.age_band)


def store_log(spark: SparkSession, data_dir: str, spec: SurveySpec = SURVEY) -> DataFrame:
    """The store's append log with its declared columns, names in lower case."""
    df = read_table(spark, data_dir, "responses")
    return df.select(*[F.col(c).alias(c.lower()) for c in spec.stored_columns])


def resolved_store(log: DataFrame, spec: SurveySpec = SURVEY) -> DataFrame:
    return upsert_latest(log, spec.key, spec.write_time, spec.value_columns)


def valid_current(log: DataFrame, d: Dictionary, spec: SurveySpec = SURVEY) -> DataFrame:
    """Latest write per id, accepted by the dictionary, in dictionary spelling."""
    return accepted_canonical(resolved_store(log, spec), d, spec)


def current_valid_rows(spark: SparkSession, data_dir: str, spec: SurveySpec = SURVEY) -> DataFrame:
    d = load_dictionary(spark, data_dir, spec)
    return valid_current(store_log(spark, data_dir, spec), d, spec)


# ----- registered jobs ----------------------------------------------------------

def upsert_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the store's append log to one row per id (latest write wins)."""
    return resolved_store(store_log(spark, data_dir))


def validate_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every stored row against the dictionary and list its errors."""
    d = load_dictionary(spark, data_dir)
    return validate(store_log(spark, data_dir), d, SURVEY)


def table_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole store as stored, with its declared schema."""
    return store_log(spark, data_dir)


def project_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the label, order predictors alphabetically and drop the write time."""
    s = SURVEY
    log = store_log(spark, data_dir)
    return log.select(s.key, F.col(s.label).alias("label"), *sorted(s.predictors))


def record_id_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids written with different contents, as produced by colliding client ids.

    Versions are counted exactly (nulls equal to nulls, NaN equal to NaN) by
    grouping twice: once per (id, value tuple), which collapses repeats with a
    map-side partial aggregate, and once per id.
    """
    s = SURVEY
    log = store_log(spark, data_dir)
    per_version = log.groupBy(s.key, *s.value_columns).agg(
        F.count("*").alias("n"), F.min(s.write_time).alias("first"), F.max(s.write_time).alias("last"))
    per_id = per_version.groupBy(s.key).agg(
        F.sum("n").alias("n_writes"), F.count("*").alias("n_versions"),
        F.min("first").alias("first_written"), F.max("last").alias("last_written"))
    return per_id.where(F.col("n_versions") >= 2).select(
        F.col(s.key).alias("id"), "n_writes", "n_versions", "first_written", "last_written")


# ----- reference SQL (DuckDB, tables registered as views under their names) ------

_S = SURVEY
_WS = "(' ' || chr(9) || chr(13) || chr(10))"
_FOLD = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"


def _sql_canon(field: str, expr: str) -> str:
    return (f"(SELECT d.level FROM field_domains d WHERE d.field = '{field}' AND d.level IS NOT NULL "
            f"AND translate(d.level, {_FOLD}) = translate(trim({expr}, {_WS}), {_FOLD}) LIMIT 1)")


def _sql_check(field: str, expr: str) -> str:
    if field in _S.numeric:
        return (f"CASE WHEN {expr} IS NULL OR isnan({expr}) THEN '{field}:missing' "
                f"WHEN {expr} < (SELECT min_allowed FROM field_domains WHERE field = '{field}') "
                f"OR {expr} > (SELECT max_allowed FROM field_domains WHERE field = '{field}') "
                f"THEN '{field}:out_of_range' END")
    return (f"CASE WHEN {expr} IS NULL THEN '{field}:missing' "
            f"WHEN {_sql_canon(field, expr)} IS NULL THEN '{field}:unknown_level' END")


def _sql_errors(fields, prefix: str = "") -> str:
    checks = ", ".join(_sql_check(f, prefix + f) for f in fields)
    return f"list_sort(list_filter([{checks}], lambda x: x IS NOT NULL))"


_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in _S.value_columns)

# the store resolved to the latest write per id, ties by the value tuple
LATEST_SQL = f"""
SELECT {', '.join(_S.stored_columns)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY written_at DESC, {_ORDER}) AS rn FROM responses
) WHERE rn = 1
"""

# current valid rows: latest per id, accepted by the dictionary, in dictionary spelling
CURRENT_VALID_SQL = f"""
SELECT id, {', '.join(_sql_canon(c, c) + ' AS ' + c if c not in _S.numeric else c for c in _S.value_columns)}, written_at
FROM ({LATEST_SQL}) latest
WHERE len({_sql_errors(_S.value_columns)}) = 0
"""

UPSERT_LATEST_SQL = LATEST_SQL

VALIDATE_RECORDS_SQL = f"""
SELECT id, written_at, len(errs) = 0 AS accepted, errs AS errors
FROM (SELECT id, written_at, {_sql_errors(_S.value_columns)} AS errs FROM responses)
"""

TABLE_SCAN_SQL = f"SELECT {', '.join(_S.stored_columns)} FROM responses"

PROJECT_COLUMNS_SQL = f"SELECT id, heartdisease AS label, {', '.join(sorted(_S.predictors))} FROM responses"

RECORD_ID_COLLISIONS_SQL = f"""
SELECT id, sum(n)::BIGINT AS n_writes, count(*)::BIGINT AS n_versions,
       min(first_w) AS first_written, max(last_w) AS last_written
FROM (SELECT id, count(*) AS n, min(written_at) AS first_w, max(written_at) AS last_w
      FROM responses GROUP BY id, {', '.join(_S.value_columns)})
GROUP BY id HAVING count(*) >= 2
"""
