"""Drift jobs on the warehouse leads: two periods split at a cut-off time, and a
month-by-month comparison against January."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import drift as D
from leadlens.sources.tables import read_leads
from leadlens.session import reliable_checkpoint

UTC = dt.timezone.utc
DEFAULT_CUTOFF = dt.datetime(2025, 4, 16, tzinfo=UTC)
TIME_COLUMNS = ("created_at", "updated_at")
_SEP = "\u0001"


def _compared_columns(leads: DataFrame) -> list[str]:
    return [c for c in leads.columns if c not in TIME_COLUMNS]


def period_pair(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF):
    """Leads tagged baseline (created before ``cutoff``) or current, and their column split."""
    leads = read_leads(spark, data_dir)
    cols = _compared_columns(leads)
    split = D.split_columns(leads.schema, leads.schema, cols)
    pair = leads.select(*cols, F.when(F.col("created_at") < F.lit(cutoff), 0).otherwise(1).alias("_side"))
    return pair, split


def _period_counts(spark, data_dir, cutoff):
    pair, cols = period_pair(spark, data_dir, cutoff)
    return D.value_counts(pair, cols), cols


def drift_value_counts(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The shared count table of the two periods."""
    return _period_counts(spark, data_dir, cutoff)[0]


def drift_test_selection(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    counts, cols = _period_counts(spark, data_dir, cutoff)
    return D.column_stats(counts, cols).select("column_name", "n", "m", "u", "test")


def drift_ks(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    counts, cols = _period_counts(spark, data_dir, cutoff)
    return D.ks_test(counts, cols)


def drift_chi_square(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    counts, cols = _period_counts(spark, data_dir, cutoff)
    return D.chi_square(counts, cols)


def drift_z_test(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    counts, cols = _period_counts(spark, data_dir, cutoff)
    return D.z_test(counts, cols)


def drift_wasserstein(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    counts, cols = _period_counts(spark, data_dir, cutoff)
    return D.wasserstein(counts, cols)


def drift_jensen_shannon(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    counts, cols = _period_counts(spark, data_dir, cutoff)
    return D.jensen_shannon(counts, cols)


def dataset_drift(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Whether at least half of the tested lead columns drift between the two periods."""
    counts, cols = _period_counts(spark, data_dir, cutoff)
    return D.dataset_verdict(D.column_results(counts, cols))


def _month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, d = [], first
    while d <= last:
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def monthly_lead_drift(spark: SparkSession, data_dir: str, baseline_month: dt.date = dt.date(2025, 1, 1),
                       last_month: dt.date = dt.date(2025, 6, 1)) -> DataFrame:
    """Dataset drift of each later month against the baseline month.

    One scan tags rows with their month (UTC month bounds as instants); one
    aggregate counts values per (month, column, value); each month's counts are
    joined to the baseline's. The tests then run once for all months, with the
    month carried in the group key.
    """
    leads = read_leads(spark, data_dir)
    cols = _compared_columns(leads)
    split = D.split_columns(leads.schema, leads.schema, cols)
    months = _month_starts(baseline_month, last_month)
    bounds = months + [_month_starts(last_month, dt.date(last_month.year + 1, 1, 1))[1]]
    month_of = None
    for start, end in zip(bounds[:-1], bounds[1:]):
        lo = dt.datetime(start.year, start.month, 1, tzinfo=UTC)
        hi = dt.datetime(end.year, end.month, 1, tzinfo=UTC)
        cond = (F.col("created_at") >= F.lit(lo)) & (F.col("created_at") < F.lit(hi))
        month_of = F.when(cond, F.lit(start)) if month_of is None else month_of.when(cond, F.lit(start))
    tagged = leads.select(*cols, month_of.alias("_month")).where(F.col("_month").isNotNull())
    rows_per_month = tagged.groupBy("_month").agg(F.count(F.lit(1)).alias("current_rows"))

    e = tagged.select("_month", F.explode(D._entries(split)).alias("e")).select("_month", "e.*")
    e = e.where(F.col("value_text").isNotNull() | F.col("value_num").isNotNull())
    per_month = e.groupBy("_month", "column_name", "value_text", "value_num").agg(F.count(F.lit(1)).alias("cnt"))
    per_month = reliable_checkpoint(per_month)
    keys = ["_month", "column_name", "value_text", "value_num"]
    base = per_month.where(F.col("_month") == F.lit(baseline_month)).select(
        F.col("column_name").alias("b_column_name"), F.col("value_text").alias("b_value_text"),
        F.col("value_num").alias("b_value_num"), F.col("cnt").alias("baseline_count"))
    later = [m for m in months if m != baseline_month]
    month_df = spark.createDataFrame([(m,) for m in later], "_month date")
    # Each baseline count is repeated once per later month (a handful of entries).
    base = base.withColumn("b__month", F.explode(F.array(*[F.lit(m) for m in later])))
    cur = per_month.where(F.col("_month") != F.lit(baseline_month)).select(
        *[F.col(k).alias(f"c_{k}") for k in keys], F.col("cnt").alias("current_count"))
    joined = base.join(cur, [base[f"b_{k}"].eqNullSafe(cur[f"c_{k}"]) for k in keys], "full")
    combined = joined.select(
        *[F.coalesce(f"b_{k}", f"c_{k}").alias(k) for k in keys],
        F.coalesce("baseline_count", F.lit(0)).alias("baseline_count"),
        F.coalesce("current_count", F.lit(0)).alias("current_count"))
    keyed = combined.select(F.concat(F.col("_month").cast("string"), F.lit(_SEP), "column_name").alias("column_name"),
                            "value_text", "value_num", "baseline_count", "current_count")
    keyed_cols = D.DriftColumns(
        text=[f"{m.isoformat()}{_SEP}{c}" for m in later for c in split.text],
        numeric=[f"{m.isoformat()}{_SEP}{c}" for m in later for c in split.numeric])
    results = D.column_results(keyed, keyed_cols)
    results = results.select(F.split("column_name", _SEP)[0].cast("date").alias("month"),
                             F.split("column_name", _SEP)[1].alias("column_name"), "test", "drifted")
    verdict = D.dataset_verdict(results, group_cols=["month"])
    out = month_df.select(F.col("_month").alias("month")).join(verdict, "month", "left") \
                  .join(rows_per_month.withColumnRenamed("_month", "month"), "month", "left")
    return out.select("month", F.coalesce("current_rows", F.lit(0)).cast("bigint").alias("current_rows"),
                      F.coalesce("tested_columns", F.lit(0)).cast("int").alias("tested_columns"),
                      F.coalesce("drifted_columns", F.lit(0)).cast("int").alias("drifted_columns"),
                      F.coalesce("dataset_drift", F.lit(False)).alias("dataset_drift"),
                      F.coalesce("drifted_names", F.array().cast("array<string>")).alias("drifted_names"))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements for the period comparison at the default cut-off. Tail
# probabilities other than the Kolmogorov series have no SQL form here.

_SQL_NUMERIC = ["lead_number", "converted", "total_visits", "total_time_spent_on_website",
                "page_views_per_visit", "asymmetrique_activity_score", "asymmetrique_profile_score"]
_SQL_TEXT = ["prospect_id", "lead_origin", "lead_source", "do_not_email", "do_not_call", "last_activity",
             "country", "specialization", "how_did_you_hear_about_x_education",
             "what_is_your_current_occupation", "what_matters_most_to_you_in_choosing_a_course", "search",
             "magazine", "newspaper_article", "x_education_forums", "newspaper", "digital_advertisement",
             "through_recommendations", "receive_more_updates_about_our_courses",
             "update_me_on_supply_chain_content", "get_updates_on_dm_content",
             "i_agree_to_pay_the_amount_through_cheque", "a_free_copy_of_mastering_the_interview",
             "lead_profile", "city", "asymmetrique_activity_index", "asymmetrique_profile_index",
             "last_notable_activity", "sales_notes"]

_SQL_COUNTS = (
    "WITH s AS (SELECT *, CASE WHEN created_at < TIMESTAMPTZ '2025-04-16 00:00:00+00' THEN 0 ELSE 1 END AS side "
    "FROM leads), e AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value_text, NULL::DOUBLE AS value_num, side "
                         f"FROM s WHERE {c} IS NOT NULL" for c in _SQL_TEXT)
    + " UNION ALL "
    + " UNION ALL ".join(
        f"SELECT '{c}', NULL, v, side FROM (SELECT CAST({c} AS DOUBLE) AS v, side FROM s) "
        f"WHERE v IS NOT NULL AND lower(CAST(v AS VARCHAR)) NOT LIKE '%nan%' AND NOT isinf(v)" for c in _SQL_NUMERIC)
    + "), c AS (SELECT column_name, value_text, value_num, count(*) FILTER (WHERE side = 0) AS baseline_count, "
      "count(*) FILTER (WHERE side = 1) AS current_count FROM e GROUP BY ALL)")

DRIFT_VALUE_COUNTS_SQL = _SQL_COUNTS + " SELECT * FROM c"

DRIFT_TEST_SELECTION_SQL = _SQL_COUNTS + f"""
SELECT column_name, sum(baseline_count)::BIGINT AS n, sum(current_count)::BIGINT AS m, count(*)::BIGINT AS u,
  CASE WHEN sum(baseline_count) = 0 OR sum(current_count) = 0 THEN NULL
       WHEN sum(baseline_count) <= 1000 AND column_name IN ({", ".join(f"'{c}'" for c in _SQL_NUMERIC)}) AND count(*) > 5 THEN 'ks'
       WHEN sum(baseline_count) <= 1000 AND count(*) > 2 THEN 'chi_square'
       WHEN sum(baseline_count) <= 1000 THEN 'z_test'
       WHEN column_name IN ({", ".join(f"'{c}'" for c in _SQL_NUMERIC)}) AND count(*) > 5 THEN 'wasserstein'
       ELSE 'jensen_shannon' END AS test
FROM c GROUP BY column_name"""

_SQL_CDF = _SQL_COUNTS + """,
t AS (SELECT column_name, sum(baseline_count) AS n, sum(current_count) AS m FROM c GROUP BY column_name),
f AS (SELECT c.column_name, value_num, baseline_count,
        sum(baseline_count) OVER w / n AS fb, sum(current_count) OVER w / m AS fc,
        lead(value_num) OVER (PARTITION BY c.column_name ORDER BY value_num) AS nxt, n, m
      FROM c JOIN t USING (column_name) WHERE value_num IS NOT NULL AND n > 0 AND m > 0
      WINDOW w AS (PARTITION BY c.column_name ORDER BY value_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

DRIFT_KS_SQL = _SQL_CDF + """,
k AS (SELECT column_name, max(abs(fb - fc)) AS statistic, any_value(n) AS n, any_value(m) AS m FROM f GROUP BY column_name),
l AS (SELECT column_name, statistic, sqrt(n * m / (n + m)) * statistic AS lam FROM k),
p AS (SELECT column_name, statistic, lam,
        CASE WHEN lam <= 0 THEN 1.0
             WHEN lam < 1 THEN 1 - sqrt(2 * pi()) / lam *
                 (SELECT sum(exp(-pow(2 * i - 1, 2) * pow(pi(), 2) / (8 * lam * lam))) FROM range(1, 50) r(i))
             ELSE 2 * (SELECT sum(pow(-1, i - 1) * exp(-2 * i * i * lam * lam)) FROM range(1, 100) r(i)) END AS pv
      FROM l)
SELECT column_name, statistic, least(greatest(pv, 0.0), 1.0) AS p_value,
       least(greatest(pv, 0.0), 1.0) <= 0.05 AS drifted FROM p"""

DRIFT_WASSERSTEIN_SQL = _SQL_CDF + """,
mu AS (SELECT column_name, sum(baseline_count * value_num) / any_value(n) AS mean FROM f GROUP BY column_name),
sd AS (SELECT f.column_name, sqrt(sum(baseline_count * pow(value_num - mean, 2)) / any_value(n)) AS std
       FROM f JOIN mu USING (column_name) GROUP BY f.column_name),
d AS (SELECT column_name, sum(abs(fb - fc) * coalesce(nxt - value_num, 0)) AS distance FROM f GROUP BY column_name)
SELECT column_name, distance, distance / greatest(std, 0.001) AS normalized,
       distance / greatest(std, 0.001) >= 0.1 AS drifted
FROM d JOIN sd USING (column_name)"""

DRIFT_JENSEN_SHANNON_SQL = _SQL_COUNTS + """,
t AS (SELECT column_name, sum(baseline_count) AS n, sum(current_count) AS m FROM c GROUP BY column_name),
sh AS (SELECT column_name, baseline_count / n AS p, current_count / m AS q FROM c JOIN t USING (column_name)
      WHERE n > 0 AND m > 0),
j AS (SELECT column_name, sqrt(greatest(sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END
                              + CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) / 2, 0)) AS distance
      FROM sh GROUP BY column_name)
SELECT column_name, distance, distance >= 0.1 AS drifted FROM j"""
