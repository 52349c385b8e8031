"""Feature fitting and model training jobs on warehouse leads and landed batches."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions import cleaning as C
from leadlens.functions import presets as P
from leadlens.operators import evaluation as E
from leadlens.operators import features as FT
from leadlens.operators import scoring as S
from leadlens.operators import training as TR
from leadlens.operators.cleaning import LeadCleaner
from leadlens.operators.landing import utc_date_of
from leadlens.plans.versions import lead_versions, merge_landed_batches
from leadlens.session import new_work_dir, reliable_checkpoint
from leadlens.sources.tables import LEADS, MODEL_COEFFICIENTS, read_table


def _cleaned_all(spark, data_dir) -> DataFrame:
    leads = read_table(spark, data_dir, LEADS)
    return LeadCleaner.fit(leads).transform(leads)


def _roles(df: DataFrame, label: str = P.LABEL):
    numeric = [f.name for f in df.schema.fields if f.name != label and C.column_role(f.dataType) == "numeric"]
    cats = [f.name for f in df.schema.fields if f.name != label and C.column_role(f.dataType) == "categorical"]
    return numeric, cats


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fill value and null count of every numeric feature of the cleaned leads."""
    cleaned = _cleaned_all(spark, data_dir)
    return FT.numeric_fill_values(cleaned, _roles(cleaned)[0])


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value and null count of every categorical feature of the cleaned leads."""
    cleaned = _cleaned_all(spark, data_dir)
    return FT.categorical_fill_values(cleaned, _roles(cleaned)[1])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator slot per (mode-filled) category of each categorical feature, as stored for later tables."""
    return FT.fit_layout(_cleaned_all(spark, data_dir), label=P.LABEL).categories(spark)


def feature_matrix(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The vector layout: kept numeric columns first, then each categorical block.

    The fitted layout is saved in ``store``, beside every lead's vector.
    """
    store = store or new_work_dir(spark, "feature-matrix")
    cleaned = _cleaned_all(spark, data_dir)
    layout = FT.fit_layout(cleaned, label=P.LABEL).save(spark, f"{store}/layout")
    layout.transform(cleaned).select(FT.FEATURES, P.LABEL).write.parquet(f"{store}/vectors")
    return layout.slots(spark)


# --------------------------------------------------------------------------- split and models

def _labeled(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, LEADS).where(F.col(P.LABEL).isNotNull())


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Rows, test rows and train rows per class of the seeded 80/20 stratified split."""
    tagged, _, _ = FT.stratified_split(_labeled(spark, data_dir), P.LABEL, seed)
    return (tagged.groupBy(F.col(P.LABEL).cast("bigint").alias("converted"))
                  .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_test").alias("test_rows"),
                       F.count_if(~F.col("is_test")).alias("train_rows")))


def fit_on_all_leads(leads: DataFrame) -> TR.ConversionModel:
    """The penalized logistic model of all labeled ``leads``."""
    return TR.ConversionModel.fit(leads.where(F.col(P.LABEL).isNotNull()), leads)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalized logistic regression on all labeled cleaned leads: one weight per slot, intercept at -1."""
    model = fit_on_all_leads(read_table(spark, data_dir, LEADS)).classifier.stages[-1]
    weights = [(i, float(w)) for i, w in enumerate(model.coefficients.toArray())] + [(-1, float(model.intercept))]
    return spark.createDataFrame(weights, "slot int, weight double")


def _clean_fit(tagged: DataFrame):
    """Fit cleaning and the layout on the rows that are not ``is_test``, and encode both sides with them."""
    tagged = reliable_checkpoint(tagged)
    cleaner = LeadCleaner.fit(tagged.where(~F.col("is_test")).drop("is_test"))
    cleaned = cleaner.transform(tagged)
    train = cleaned.where(~F.col("is_test")).drop("is_test")
    layout = FT.fit_layout(train, label=P.LABEL)
    vec = layout.transform(cleaned).select(FT.FEATURES, F.col(P.LABEL).cast("double").alias(TR.LABEL), "is_test")
    vec = reliable_checkpoint(vec)
    return cleaner, layout, vec.where(~F.col("is_test")), vec.where(F.col("is_test"))


def _split_clean_fit(spark, data_dir, seed=42):
    """Split labeled leads, fit cleaning and the layout on the training side only."""
    tagged, counts, quotas = FT.stratified_split(_labeled(spark, data_dir), P.LABEL, seed)
    n_test = sum(quotas.values())
    return *_clean_fit(tagged), sum(counts.values()) - n_test, n_test


def train_random_forest(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    _, _, train_v, test_v, n_train, n_test = _split_clean_fit(spark, data_dir)
    model = TR.random_forest(trees).fit(train_v)
    m = TR.holdout_metrics(model.transform(test_v))
    return spark.createDataFrame([("random_forest", trees, n_train, n_test, m["accuracy"], m["auc"])],
                                 "model_name string, trees int, train_rows bigint, test_rows bigint, "
                                 "accuracy double, auc double")


def train_boosted_trees(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    _, layout, train_v, test_v, n_train, n_test = _split_clean_fit(spark, data_dir)
    model = TR.fit_boosted_trees(train_v, n_train, layout, rounds)
    m = TR.holdout_metrics(model.transform(test_v))
    return spark.createDataFrame([("boosted_trees", rounds, n_train, n_test, m["accuracy"], m["auc"])],
                                 "model_name string, rounds int, train_rows bigint, test_rows bigint, "
                                 "accuracy double, auc double")


def _fit_all_types(spark, store, run, train_v, test_v, n_train, layout):
    """Fit the three model types, log each one's settings and test metrics: name -> (model, metrics)."""
    out = {}
    for name, est, fit in (("logistic_regression", TR.logistic(n_train), TR.fit_logistic),
                           ("random_forest", TR.random_forest(), lambda vectors, *_: TR.random_forest().fit(vectors)),
                           ("boosted_trees", TR.boosted_trees(), TR.fit_boosted_trees)):
        model = fit(train_v, n_train, layout)
        m = TR.holdout_metrics(model.transform(test_v))
        TR.log_run(spark, store, "lead_conversion", run, name, {p.name: v for p, v in est.extractParamMap().items()}, m)
        out[name] = model, m
    return out


def _new_run() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")


def _best(aucs: list[float | None]) -> int:
    """The place of the highest AUC; none loses to any, and ties go to the first."""
    return max(range(len(aucs)), key=lambda i: (-1.0 if aucs[i] is None else aucs[i], -i))


def train_and_select_model(spark: SparkSession, data_dir: str, store: str | None = None,
                           training_date: str | None = None) -> DataFrame:
    """Fit the three model families on one split, keep the best test AUC, publish it."""
    cleaner, layout, train_v, test_v, n_train, n_test = _split_clean_fit(spark, data_dir)
    store = store or new_work_dir(spark, "models")
    fitted = _fit_all_types(spark, store, _new_run(), train_v, test_v, n_train, layout)
    best = _best([m["auc"] for _, m in fitted.values()])
    classifier, metrics = list(fitted.values())[best]
    model = TR.ConversionModel(cleaner, layout, PipelineModel(stages=[classifier]))
    TR.publish(spark, model, store, training_date or dt.date.today().isoformat(), metrics)
    return spark.createDataFrame([(name, i + 1, m["accuracy"], m["auc"], i == best) for i, (name, (_, m)) in enumerate(fitted.items())],
                                 "model_name string, position int, accuracy double, auc double, is_best boolean")


def monthly_model_update(spark: SparkSession, data_dir: str, month: dt.date = dt.date(2025, 6, 1),
                         store: str | None = None) -> DataFrame:
    """Train all model types on the lead history before ``month`` and publish the best one if it beats the published model.

    The history is the warehouse leads with every landed batch merged in, and the leads created
    in ``month`` are the test. The newest published model stays unless a new one has a higher AUC
    there. New models have no AUC if the rows before or in the month lack a class; the published
    one needs both classes in the month only. Metrics of all four go to the run log in ``store``.
    """
    store = store or new_work_dir(spark, "models")
    created = F.trunc(utc_date_of(F.col("created_at")), "month")
    first = F.lit(month.replace(day=1))
    leads = merge_landed_batches(spark, data_dir).drop("source_file").where(F.col(P.LABEL).isin(0, 1) & (created <= first))
    tagged = reliable_checkpoint(leads.withColumn("is_test", created == first))
    rows = {side: {} for side in (False, True)}
    for r in tagged.groupBy("is_test", P.LABEL).count().collect():
        rows[r["is_test"]][r[P.LABEL]] = r["count"]
    n_train, n_test = (sum(rows[side].values()) for side in (False, True))

    newest = read_table(spark, data_dir, MODEL_COEFFICIENTS).agg(F.max("model_id")).first()[0]
    published = S.load_models(read_table(spark, data_dir, MODEL_COEFFICIENTS), [newest])[0]
    test = tagged.where("is_test").drop("is_test")
    run, metrics = _new_run(), TR.score_metrics(S.score(test, published, [F.col(P.LABEL).alias("label")]))
    TR.log_run(spark, store, "lead_conversion", run, "published", {"model_id": newest}, metrics)
    results = {"published": (None, metrics)}
    if len(rows[False]) == 2 and n_test:
        cleaner, layout, train_v, test_v = _clean_fit(tagged)
        results |= _fit_all_types(spark, store, run, train_v, test_v, n_train, layout)
    else:
        nothing = dict.fromkeys(metrics)
        for name in ("logistic_regression", "random_forest", "boosted_trees"):
            TR.log_run(spark, store, "lead_conversion", run, name, {}, nothing)
            results[name] = None, nothing
    best = _best([m["auc"] for _, m in results.values()])
    classifier, metrics = list(results.values())[best]
    if classifier is not None:
        TR.publish(spark, TR.ConversionModel(cleaner, layout, PipelineModel(stages=[classifier])), store,
                   month.replace(day=1).isoformat(), metrics, "monthly")
    return spark.createDataFrame(
        [(i + 1, name, n_train if i else None, n_test, m["auc"], i == best) for i, (name, (_, m)) in enumerate(results.items())],
        "position int, model_name string, train_rows bigint, test_rows bigint, auc double, is_best boolean")


def retraining_backtest(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2025, 1, 1),
                        last: dt.date = dt.date(2025, 6, 1)) -> DataFrame:
    """Test AUC per month of a model fitted once on the ``first`` month and of one refitted
    on all months before, each lead taken in its latest version.

    An AUC is null when its training or test rows lack a class.
    """
    month = F.trunc(utc_date_of(F.col("created_at")), "month")
    leads = lead_versions(spark, data_dir).where(F.col(P.LABEL).isNotNull()).withColumn("_month", month)
    leads = reliable_checkpoint(leads.where(F.col("_month").between(first, last)))
    per_month = {r["_month"]: r for r in leads.groupBy("_month").agg(
        F.count(F.lit(1)).alias("n"), F.sum(P.LABEL).alias("converted")).collect()}
    months = [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1)
              for i in range((last.year - first.year) * 12 + last.month - first.month + 1)]

    def size(chosen):
        found = [per_month[m] for m in chosen if m in per_month]
        n, converted = sum(r["n"] for r in found), sum(r["converted"] for r in found)
        return n, 0 < converted < n

    def fit(until):
        rows, both_classes = size([m for m in months if m < until])
        train = leads.where(F.col("_month") < until).drop("_month")
        return rows, TR.ConversionModel.fit(train) if both_classes else None

    fixed_rows, fixed = fit(months[1])
    out = []
    for tested in months[1:]:
        rows, model = (fixed_rows, fixed) if tested == months[1] else fit(tested)
        n, both_classes = size([tested])
        test = leads.where(F.col("_month") == tested).drop("_month")
        fixed_auc = _auc(fixed, test) if fixed and both_classes else None
        auc = fixed_auc if model is fixed else _auc(model, test) if model and both_classes else None
        out.append((tested, n, fixed_rows, rows, fixed_auc, auc))
    return spark.createDataFrame(out, "month date, test_rows bigint, fixed_rows bigint, retrained_rows bigint, "
                                      "fixed_auc double, retrained_auc double")


def _auc(model: TR.ConversionModel, test: DataFrame) -> float:
    scored = model.score(test).select(F.lit(1).alias("g"), F.col(P.LABEL).alias("label"), F.col("p1").alias("probability"))
    return E.roc_auc(scored, ["g"]).first()["auc"]


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the offline-cleaned leads for the fitted statistics and
# the split's class quotas (which rows are tested is left open, their numbers are not).

def _cleaned_sql() -> str:
    from leadlens.plans.cleaning import CLEAN_LEADS_FULL_SQL
    return CLEAN_LEADS_FULL_SQL


_NUMERIC_FEATURES = ["do_not_email", "do_not_call", "total_visits", "total_time_spent_on_website",
                     "page_views_per_visit", "search", "magazine", "newspaper_article", "x_education_forums",
                     "newspaper", "digital_advertisement", "through_recommendations",
                     "receive_more_updates_about_our_courses", "update_me_on_supply_chain_content",
                     "get_updates_on_dm_content", "i_agree_to_pay_the_amount_through_cheque",
                     "a_free_copy_of_mastering_the_interview", "asymmetrique_activity_index",
                     "asymmetrique_profile_index", "asymmetrique_activity_score", "asymmetrique_profile_score"]
_CATEGORICAL_FEATURES = ["lead_origin", "lead_source", "last_activity", "country", "specialization",
                         "how_did_you_hear_about_x_education", "what_is_your_current_occupation",
                         "what_matters_most_to_you_in_choosing_a_course", "lead_profile", "city",
                         "last_notable_activity", "sales_notes"]

IMPUTE_MEAN_SQL = f"WITH cl AS ({_cleaned_sql()}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(CAST({c} AS DOUBLE)) AS mean, count(*) - count({c}) AS filled, "
    f"count({c}) = 0 AS dropped FROM cl" for c in _NUMERIC_FEATURES)

IMPUTE_MODE_SQL = f"WITH cl AS ({_cleaned_sql()}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT v FROM (SELECT {c} AS v, count(*) AS k FROM cl WHERE {c} IS NOT NULL "
    f"GROUP BY {c}) ORDER BY k DESC, v LIMIT 1) AS mode, coalesce((SELECT max(k) FROM (SELECT count(*) AS k "
    f"FROM cl WHERE {c} IS NOT NULL GROUP BY {c})), 0) AS mode_rows, count(*) - count({c}) AS filled FROM cl"
    for c in _CATEGORICAL_FEATURES)

STRATIFIED_SPLIT_SQL = """
WITH c AS (SELECT converted, count(*) AS rows FROM leads WHERE converted IS NOT NULL GROUP BY converted),
t AS (SELECT sum(rows) AS n, CAST(ceil(0.2 * sum(rows) - 1e-9) AS BIGINT) AS total FROM c),
e AS (SELECT converted, rows, total * rows / n AS exact, floor(total * rows / n) AS fl, total FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY exact - fl DESC, converted) AS rk,
             total - sum(fl) OVER () AS spare FROM e)
SELECT converted, rows, CAST(fl + CASE WHEN rk <= spare THEN 1 ELSE 0 END AS BIGINT) AS test_rows,
       rows - CAST(fl + CASE WHEN rk <= spare THEN 1 ELSE 0 END AS BIGINT) AS train_rows FROM r"""

_CATS_SQL = f"WITH cl AS ({_cleaned_sql()}), cats AS (" + " UNION ALL ".join(
    f"SELECT {i} AS col_order, '{c}' AS column_name, coalesce({c}, (SELECT v FROM (SELECT {c} AS v, count(*) AS k "
    f"FROM cl WHERE {c} IS NOT NULL GROUP BY {c}) ORDER BY k DESC, v LIMIT 1)) AS category FROM cl"
    for i, c in enumerate(_CATEGORICAL_FEATURES)) + "), slots AS (SELECT col_order, column_name, category, " \
    "count(*) AS rows, CAST(row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS INTEGER) AS slot " \
    "FROM cats WHERE category IS NOT NULL GROUP BY col_order, column_name, category)"

ONE_HOT_ENCODE_SQL = _CATS_SQL + " SELECT column_name, category, slot, rows FROM slots"

FEATURE_MATRIX_SQL = (
    _CATS_SQL + ", sizes AS (SELECT col_order, count(*) AS size FROM slots GROUP BY col_order), "
    f"offs AS (SELECT col_order, {len(_NUMERIC_FEATURES)} + coalesce(sum(size) OVER (ORDER BY col_order "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM sizes) "
    "SELECT CAST(i AS INTEGER) AS slot, c AS source_column, NULL AS category FROM (VALUES "
    + ", ".join(f"({i}, '{c}')" for i, c in enumerate(_NUMERIC_FEATURES)) + ") v(i, c) "
    "UNION ALL SELECT CAST(off + slot AS INTEGER), column_name, category FROM slots JOIN offs USING (col_order)")
