"""Cleaning jobs over the warehouse leads table.

Every per-value report aggregates first (one partial/final aggregate per job,
combined map-side) and applies the recode rule to the distinct values
afterwards, so the rule runs once per distinct value rather than once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions import cleaning as C
from leadlens.functions import presets as P
from leadlens.operators.cleaning import LeadCleaner, clean_full
from leadlens.session import reliable_checkpoint
from leadlens.sources.tables import read_leads, read_table, LEADS

FLAG_COLUMNS = C.normalized_names(P.RAW_FLAGS)
ORDINAL_COLUMNS = C.normalized_names(P.RAW_ORDINAL_INDEXES)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))


def _multi_value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, raw_value, rows) for several string columns in one scan and one shuffle."""
    long = df.select(*columns).unpivot([], columns, "column_name", "raw_value")
    return long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


# --------------------------------------------------------------------------- projections

def drop_identifiers(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    """Warehouse leads without the two identifier columns (strict: both must exist)."""
    return C.drop_identifiers(read_table(spark, data_dir, LEADS), strict=strict)


def drop_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse leads whose conversion label is present."""
    return C.drop_unlabeled(read_table(spark, data_dir, LEADS))


def warehouse_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole leads table with stored types; NaN read as NULL."""
    return read_leads(spark, data_dir)


# --------------------------------------------------------------------------- value rules

def yes_no_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead row's fourteen flags encoded 1 for exactly 'Yes', else 0."""
    leads = read_table(spark, data_dir, LEADS)
    return leads.select("lead_number", *[C.yes_no_flag(F.col(c)).alias(c) for c in FLAG_COLUMNS])


def ordinal_prefix(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Rank of each distinct ordinal index label, per index column, with its row count."""
    counts = _multi_value_counts(read_table(spark, data_dir, LEADS), ORDINAL_COLUMNS)
    return counts.select("column_name", "raw_value",
                         C.ordinal_prefix(F.col("raw_value"), strict=strict).alias("value"), "rows")


def _single_recode(spark, data_dir, column, rule) -> DataFrame:
    counts = _value_counts(read_table(spark, data_dir, LEADS), column)
    return counts.select("raw_value", rule(F.col("raw_value")).alias("value"), "rows")


def recode_lead_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lead sources with their canonical spelling."""
    return _single_recode(spark, data_dir, "lead_source",
                          lambda c: C.recode(c, P.LEAD_SOURCE_RECODES))


def recode_blog_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lead sources, those mentioning a blog mapped to referral sites."""
    return _single_recode(spark, data_dir, "lead_source", C.recode_by_substring)


def null_country_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct countries, placeholder values mapped to NULL."""
    return _single_recode(spark, data_dir, "country",
                          lambda c: C.recode(c, P.COUNTRY_SENTINELS))


def recode_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_recode(spark, data_dir, "specialization",
                          lambda c: C.recode(c, P.SPECIALIZATION_RECODES))


def recode_referral_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_recode(spark, data_dir, P.REFERRAL_CHANNEL_COLUMN,
                          lambda c: C.recode(c, P.REFERRAL_CHANNEL_RECODES))


def recode_motivation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_recode(spark, data_dir, P.MOTIVATION_COLUMN,
                          lambda c: C.recode(c, P.MOTIVATION_RECODES))


def recode_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of both activity columns with their activity class."""
    counts = _multi_value_counts(read_table(spark, data_dir, LEADS), P.ACTIVITY_COLUMNS)
    return counts.select("column_name", "raw_value",
                         C.recode(F.col("raw_value"), P.ACTIVITY_RECODES).alias("value"), "rows")


def recode_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lead profile and city values with the form placeholder made explicit."""
    counts = _multi_value_counts(read_table(spark, data_dir, LEADS), ["lead_profile", "city"])
    value = (F.when(F.col("column_name") == "lead_profile",
                    C.recode(F.col("raw_value"), P.LEAD_PROFILE_RECODES))
              .otherwise(C.recode(F.col("raw_value"), P.CITY_RECODES)))
    return counts.select("column_name", "raw_value", value.alias("value"), "rows")


# --------------------------------------------------------------------------- top-k sources

def _source_summary(leads: DataFrame) -> DataFrame:
    """Per cleaned (pre-bucket) source: all rows, labeled rows and conversions, in one aggregate.

    The summary has one row per distinct source and is read twice (top-k choice
    and bucketing), so it is written once rather than re-aggregated.
    """
    return reliable_checkpoint(
        leads.select(C.cleaned_lead_source(F.col("lead_source")).alias("value"), "converted")
             .groupBy("value")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count("converted").alias("labeled"),
                  F.count(F.when(F.col("converted") == 1, 1)).alias("conversions")))


def _rank_top(summary: DataFrame, k: int) -> DataFrame:
    """Attach rank 1..k to the k most frequent non-null values (ties by value)."""
    top = (summary.where(F.col("value").isNotNull())
                  .orderBy(F.desc("rows"), F.asc("value")).limit(k)
                  .select(F.col("value").alias("_top"), F.col("rows").alias("_top_rows")))
    from pyspark.sql.window import Window
    # At most k rows: a single-partition window here is bounded by k.
    top = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("_top_rows"), F.asc("_top"))).cast("int")).drop("_top_rows")
    return summary.join(F.broadcast(top), summary["value"] == top["_top"], "left").drop("_top")


def top_k_lead_source(spark: SparkSession, data_dir: str, k: int = P.TOP_K_SOURCES) -> DataFrame:
    """Each cleaned source with its frequency rank and the bucket it falls in."""
    ranked = _rank_top(_source_summary(read_table(spark, data_dir, LEADS)), k)
    bucket = F.when(F.col("rank").isNotNull(), F.col("value")).otherwise(F.lit(P.OTHER))
    return ranked.select("value", "rank", bucket.alias("bucket"), "rows")


def conversion_rate_by_source(spark: SparkSession, data_dir: str, k: int = P.TOP_K_SOURCES) -> DataFrame:
    """Leads, conversions and conversion rate per cleaned, top-k bucketed lead source.

    One scan and one aggregate over the leads: the per-source summary carries
    everything, and both the top-k choice and the bucketing run on it.
    """
    ranked = _rank_top(_source_summary(read_table(spark, data_dir, LEADS)), k)
    bucket = F.when(F.col("rank").isNotNull(), F.col("value")).otherwise(F.lit(P.OTHER))
    out = (ranked.groupBy(bucket.alias("lead_source"))
                 .agg(F.sum("labeled").alias("leads"), F.sum("conversions").alias("conversions")))
    out = out.where(F.col("leads") > 0)
    return out.select("lead_source", F.col("leads").cast("bigint").alias("leads"),
                      F.col("conversions").cast("bigint").alias("conversions"),
                      (F.col("conversions") / F.col("leads")).alias("rate"))


# --------------------------------------------------------------------------- full recipe

def clean_leads_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline cleaning of every lead row, with the source list fitted on the same rows."""
    leads = read_table(spark, data_dir, LEADS)
    cleaner = LeadCleaner.fit(leads)
    return cleaner.transform(leads)


def split_features_label(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which side (feature or label) each cleaned column is on.

    Both sides are also written (Parquet, under ``out_dir``) with one row per
    lead row and a shared ``row_key``, never aligned by position.
    """
    from leadlens.operators.features import with_row_keys
    from leadlens.session import new_work_dir
    leads = read_table(spark, data_dir, LEADS)
    cleaned = LeadCleaner.fit(leads).transform(with_row_keys(leads))
    features, label = split_features_and_label(cleaned)
    out_dir = out_dir or new_work_dir(spark, "features-label")
    features.write.mode("overwrite").parquet(f"{out_dir}/features")
    label.write.mode("overwrite").parquet(f"{out_dir}/label")
    rows = [(c, "label" if c == P.LABEL else "feature") for c in cleaned.columns if c != "row_key"]
    return spark.createDataFrame(rows, "column_name string, side string")


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each cleaned feature column, from its type alone."""
    cleaned = clean_leads_full(spark, data_dir)
    rows = [(f.name, f.dataType.simpleString(), C.column_role(f.dataType))
            for f in cleaned.schema.fields if f.name != P.LABEL]
    return spark.createDataFrame(rows, "column_name string, data_type string, role string")


def split_features_and_label(cleaned: DataFrame, label: str = P.LABEL,
                             row_key: str = "row_key") -> tuple[DataFrame, DataFrame]:
    """Features and label as two tables sharing ``row_key`` (never aligned by position)."""
    if row_key not in cleaned.columns:
        raise ValueError(f"missing row key column {row_key!r}")
    feats = [c for c in cleaned.columns if c not in (label, row_key)]
    return cleaned.select(row_key, *feats), cleaned.select(row_key, label)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables that state what each job returns;
# the tests compare each job with its statement.

def _sql_str(v: str | None) -> str:
    return "NULL" if v is None else "'" + v.replace("'", "''") + "'"


def _sql_recode(col: str, mapping) -> str:
    whens = " ".join(f"WHEN {col} = {_sql_str(k)} THEN {_sql_str(v)}" for k, v in mapping.items())
    return f"CASE {whens} ELSE {col} END"


_SQL_CLEAN_SOURCE = ("CASE WHEN contains(lower(" + _sql_recode("lead_source", P.LEAD_SOURCE_RECODES)
                     + "), 'blog') THEN 'Referral Sites' ELSE "
                     + _sql_recode("lead_source", P.LEAD_SOURCE_RECODES) + " END")

_SQL_ORDINAL = ("CASE split_part({c}, '.', 1) WHEN '01' THEN 3.0 WHEN '02' THEN 2.0 "
                "WHEN '03' THEN 1.0 ELSE TRY_CAST(split_part({c}, '.', 1) AS DOUBLE) END")

def sql_not_nan(c: str) -> str:
    """DuckDB expression: ``c`` with NaN as NULL (tested on its text, which stays reliable)."""
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE {c} END"


DROP_IDENTIFIERS_SQL = "SELECT * EXCLUDE (prospect_id, lead_number) FROM leads"

DROP_UNLABELED_SQL = "SELECT * FROM leads WHERE converted IS NOT NULL"

WAREHOUSE_SCAN_SQL = ("SELECT * REPLACE ("
                      + ", ".join(f"{sql_not_nan(c)} AS {c}" for c in (
                          "total_visits", "page_views_per_visit", "asymmetrique_activity_score",
                          "asymmetrique_profile_score"))
                      + ") FROM leads")

YES_NO_FLAGS_SQL = ("SELECT lead_number, "
                    + ", ".join(f"CAST(CASE WHEN {c} = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS {c}"
                                for c in FLAG_COLUMNS)
                    + " FROM leads")

ORDINAL_PREFIX_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, {_SQL_ORDINAL.format(c=c)} AS value, "
    f"count(*) AS rows FROM leads GROUP BY {c}" for c in ORDINAL_COLUMNS)


def _single_recode_sql(col: str, expr: str) -> str:
    return (f"SELECT raw_value, {expr.replace(col, 'raw_value')} AS value, rows FROM "
            f"(SELECT {col} AS raw_value, count(*) AS rows FROM leads GROUP BY {col})")


RECODE_LEAD_SOURCE_SQL = _single_recode_sql("lead_source", _sql_recode("lead_source", P.LEAD_SOURCE_RECODES))
RECODE_BLOG_SOURCES_SQL = _single_recode_sql(
    "lead_source", "CASE WHEN contains(lower(lead_source), 'blog') THEN 'Referral Sites' ELSE lead_source END")
NULL_COUNTRY_SENTINELS_SQL = _single_recode_sql("country", _sql_recode("country", P.COUNTRY_SENTINELS))
RECODE_SPECIALIZATION_SQL = _single_recode_sql(
    "specialization", _sql_recode("specialization", P.SPECIALIZATION_RECODES))
RECODE_REFERRAL_CHANNEL_SQL = _single_recode_sql(
    P.REFERRAL_CHANNEL_COLUMN, _sql_recode(P.REFERRAL_CHANNEL_COLUMN, P.REFERRAL_CHANNEL_RECODES))
RECODE_MOTIVATION_SQL = _single_recode_sql(
    P.MOTIVATION_COLUMN, _sql_recode(P.MOTIVATION_COLUMN, P.MOTIVATION_RECODES))

RECODE_ACTIVITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, raw_value, {_sql_recode('raw_value', P.ACTIVITY_RECODES)} AS value, rows "
    f"FROM (SELECT {c} AS raw_value, count(*) AS rows FROM leads GROUP BY {c})" for c in P.ACTIVITY_COLUMNS)

RECODE_PLACEHOLDERS_SQL = (
    f"SELECT 'lead_profile' AS column_name, raw_value, {_sql_recode('raw_value', P.LEAD_PROFILE_RECODES)} AS value, rows "
    "FROM (SELECT lead_profile AS raw_value, count(*) AS rows FROM leads GROUP BY lead_profile) UNION ALL "
    f"SELECT 'city', raw_value, {_sql_recode('raw_value', P.CITY_RECODES)}, rows "
    "FROM (SELECT city AS raw_value, count(*) AS rows FROM leads GROUP BY city)")

TOP_K_LEAD_SOURCE_SQL = f"""
WITH s AS (SELECT {_SQL_CLEAN_SOURCE} AS value FROM leads),
c AS (SELECT value, count(*) AS rows FROM s GROUP BY value),
r AS (SELECT value, CAST(row_number() OVER (ORDER BY rows DESC, value) AS INTEGER) AS rank
      FROM c WHERE value IS NOT NULL ORDER BY rows DESC, value LIMIT 8)
SELECT c.value, r.rank, CASE WHEN r.rank IS NULL THEN 'Other' ELSE c.value END AS bucket, c.rows
FROM c LEFT JOIN r ON c.value = r.value"""

CONVERSION_RATE_BY_SOURCE_SQL = f"""
WITH s AS (SELECT {_SQL_CLEAN_SOURCE} AS value, converted FROM leads),
top AS (SELECT value FROM (SELECT value, count(*) AS n FROM s WHERE value IS NOT NULL GROUP BY value)
        ORDER BY n DESC, value LIMIT 8),
b AS (SELECT CASE WHEN value IN (SELECT value FROM top) THEN value ELSE 'Other' END AS lead_source,
             converted FROM s WHERE converted IS NOT NULL)
SELECT lead_source, count(*) AS leads, count(*) FILTER (WHERE converted = 1) AS conversions,
       count(*) FILTER (WHERE converted = 1) / count(*) AS rate
FROM b GROUP BY lead_source"""


def _clean_full_select() -> str:
    top = ("(SELECT value FROM (SELECT value, count(*) AS n FROM (SELECT "
           + _SQL_CLEAN_SOURCE + " AS value FROM leads) WHERE value IS NOT NULL GROUP BY value) "
           "ORDER BY n DESC, value LIMIT 8)")
    exprs = []
    flag_set = set(FLAG_COLUMNS)
    for c in ["lead_origin", "lead_source", "do_not_email", "do_not_call", "converted", "total_visits",
              "total_time_spent_on_website", "page_views_per_visit", "last_activity", "country",
              "specialization", "how_did_you_hear_about_x_education", "what_is_your_current_occupation",
              "what_matters_most_to_you_in_choosing_a_course", "search", "magazine", "newspaper_article",
              "x_education_forums", "newspaper", "digital_advertisement", "through_recommendations",
              "receive_more_updates_about_our_courses", "update_me_on_supply_chain_content",
              "get_updates_on_dm_content", "i_agree_to_pay_the_amount_through_cheque",
              "a_free_copy_of_mastering_the_interview", "lead_profile", "city",
              "asymmetrique_activity_index", "asymmetrique_profile_index", "asymmetrique_activity_score",
              "asymmetrique_profile_score", "last_notable_activity", "sales_notes", "created_at",
              "updated_at"]:
        if c in flag_set:
            e = f"CAST(CASE WHEN {c} = 'Yes' THEN 1 ELSE 0 END AS INTEGER)"
        elif c in ORDINAL_COLUMNS:
            e = _SQL_ORDINAL.format(c=c)
        elif c == "lead_source":
            e = f"CASE WHEN {_SQL_CLEAN_SOURCE} IN {top} THEN {_SQL_CLEAN_SOURCE} ELSE 'Other' END"
        elif c in P.ACTIVITY_COLUMNS:
            e = _sql_recode(c, P.ACTIVITY_RECODES)
        elif c == "country":
            e = _sql_recode(c, P.COUNTRY_SENTINELS)
        elif c == "specialization":
            e = _sql_recode(c, P.SPECIALIZATION_RECODES)
        elif c == P.REFERRAL_CHANNEL_COLUMN:
            e = _sql_recode(c, P.REFERRAL_CHANNEL_RECODES)
        elif c == P.MOTIVATION_COLUMN:
            e = _sql_recode(c, P.MOTIVATION_RECODES)
        elif c == "lead_profile":
            e = _sql_recode(c, P.LEAD_PROFILE_RECODES)
        elif c == "city":
            e = _sql_recode(c, P.CITY_RECODES)
        elif c in ("total_visits", "page_views_per_visit", "asymmetrique_activity_score",
                   "asymmetrique_profile_score"):
            e = sql_not_nan(c)
        else:
            e = c
        exprs.append(f"{e} AS {c}")
    return "SELECT " + ",\n  ".join(exprs) + " FROM leads"


CLEAN_LEADS_FULL_SQL = _clean_full_select()

SPLIT_FEATURES_LABEL_SQL = (
    "SELECT column_name, CASE WHEN column_name = 'converted' THEN 'label' ELSE 'feature' END AS side "
    f"FROM (DESCRIBE ({CLEAN_LEADS_FULL_SQL}))")

SELECT_BY_TYPE_SQL = (
    "SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' "
    "WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' ELSE 'timestamp' END AS data_type, "
    "CASE WHEN column_type = 'VARCHAR' THEN 'categorical' "
    "WHEN column_type IN ('INTEGER', 'BIGINT', 'DOUBLE', 'FLOAT', 'SMALLINT', 'TINYINT', 'HUGEINT') "
    "OR column_type LIKE 'DECIMAL%' THEN 'numeric' ELSE 'other' END AS role "
    f"FROM (DESCRIBE ({CLEAN_LEADS_FULL_SQL})) WHERE column_name <> 'converted'")
