"""Jobs that use published models: scoring, evaluation, tiers, attributions,
model comparison and the model version records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadlens.operators import evaluation as E
from leadlens.operators import registry as R
from leadlens.operators import scoring as S
from leadlens.operators.scan import running_sums
from leadlens.plans.cleaning import CLEAN_LEADS_FULL_SQL, FLAG_COLUMNS, ORDINAL_COLUMNS
from leadlens.plans.versions import lead_versions
from leadlens.sources.tables import LEADS, MODEL_COEFFICIENTS, MODEL_REGISTRY, read_table
from leadlens.session import reliable_checkpoint


def default_model_id(spark: SparkSession, data_dir: str) -> int:
    """The first published model (smallest id)."""
    return int(read_table(spark, data_dir, MODEL_COEFFICIENTS).agg(F.min("model_id")).first()[0])


def _model(spark, data_dir, model_id):
    model_id = default_model_id(spark, data_dir) if model_id is None else model_id
    models = S.load_models(read_table(spark, data_dir, MODEL_COEFFICIENTS), [model_id])
    if not models:
        raise ValueError(f"no published model {model_id}")
    return models[0]


def batch_score(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Class-1 probability and 0/1 prediction of a published model for every lead row."""
    m = _model(spark, data_dir, model_id)
    return S.score(read_table(spark, data_dir, LEADS), m, ["lead_number", "updated_at"])


def _labeled_scores(spark, data_dir, model_id):
    m = _model(spark, data_dir, model_id)
    scored = S.score(read_table(spark, data_dir, LEADS).where(F.col("converted").isNotNull()), m,
                     [F.col("converted").alias("label")])
    return m, scored.withColumn("model_id", F.lit(m.model_id).cast("bigint"))


def accuracy(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    _, s = _labeled_scores(spark, data_dir, model_id)
    return E.accuracy(s, ["model_id"])


def roc_auc(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    _, s = _labeled_scores(spark, data_dir, model_id)
    return E.roc_auc(s, ["model_id"])


def f1_score(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    _, s = _labeled_scores(spark, data_dir, model_id)
    return E.f1(s, ["model_id"])


def confusion_matrix(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    _, s = _labeled_scores(spark, data_dir, model_id)
    return E.confusion_matrix(s, ["model_id"])


def classification_report(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    _, s = _labeled_scores(spark, data_dir, model_id)
    return E.classification_report(s, ["model_id"])


def score_tiers(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Leads, labeled leads and conversions per probability band (all three bands)."""
    m = _model(spark, data_dir, model_id)
    s = S.score(read_table(spark, data_dir, LEADS), m, ["converted"])
    agg = (s.groupBy(S.tier(F.col("probability")).alias("tier"))
            .agg(F.count(F.lit(1)).alias("leads"), F.count("converted").alias("labeled"),
                 F.count_if(F.col("converted") == 1).alias("conversions")))
    tiers = spark.createDataFrame([("High",), ("Medium",), ("Low",)], "tier string")
    out = tiers.join(agg, "tier", "left")
    z = F.lit(0).cast("bigint")
    return out.select(F.lit(m.model_id).cast("bigint").alias("model_id"), "tier",
                      F.coalesce("leads", z).alias("leads"), F.coalesce("labeled", z).alias("labeled"),
                      F.coalesce("conversions", z).alias("conversions"),
                      F.when(F.coalesce("labeled", z) == 0, F.lit(None))
                       .otherwise(F.col("conversions") / F.col("labeled")).alias("conversion_rate"))


def linear_attributions(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    m = _model(spark, data_dir, model_id)
    return S.attributions(read_table(spark, data_dir, LEADS), m)


def explained_lead_scores(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Every lead once, with its conversion tier and how much each feature raised or lowered its score."""
    m = _model(spark, data_dir, model_id)
    explained = S.explain(lead_versions(spark, data_dir), m, ["prospect_id", "lead_number"])
    return explained.select("prospect_id", "lead_number", "probability", S.tier(F.col("probability")).alias("tier"),
                            "base", "reasons")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, F1 and AUC of every published model on labeled leads; best by AUC."""
    models = S.load_models(read_table(spark, data_dir, MODEL_COEFFICIENTS))
    labeled = read_table(spark, data_dir, LEADS).where(F.col("converted").isNotNull())
    s = S.score_many(labeled, models, [F.col("converted").alias("label")])
    s = reliable_checkpoint(s)
    acc = E.accuracy(s, ["model_id"]).select("model_id", "accuracy")
    f1 = E.f1(s, ["model_id"]).select("model_id", "f1")
    auc = E.roc_auc(s, ["model_id"]).select("model_id", "auc")
    out = reliable_checkpoint(acc.join(f1, "model_id").join(auc, "model_id"))
    best = out.orderBy(F.desc_nulls_last("auc"), F.asc("model_id")).select("model_id").first()
    is_best = (F.col("model_id") == F.lit(best["model_id"])) if best else F.lit(False)
    return out.select("model_id", "accuracy", "f1", "auc", is_best.alias("is_best"))


def latest_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.current_versions(read_table(spark, data_dir, MODEL_REGISTRY))


def run_log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.run_log(read_table(spark, data_dir, MODEL_REGISTRY))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.best_by_auc(read_table(spark, data_dir, MODEL_REGISTRY))


def conversion_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads and conversions in each best-scored tenth of the leads, per published model.

    Each lead counts once, in its latest version. Places come from distributed
    running counts, so no model's ranking passes through one task.
    """
    models = S.load_models(read_table(spark, data_dir, MODEL_COEFFICIENTS))
    leads = lead_versions(spark, data_dir).where(F.col("converted").isNotNull())
    scored = S.score_many(leads, models, ["lead_number", "prospect_id", "converted"])
    placed = scored.select("model_id", "converted", "probability", F.lit(1).alias("place"), F.struct(
        (-F.round("probability", 9)).alias("worse"), "lead_number", "prospect_id").alias("order"))
    placed = running_sums(placed, ["model_id"], "order", ["place"])
    sizes = placed.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"))
    tenth = F.expr("(10 * place_cum + n - 1) div n").cast("int")
    tenths = (placed.join(F.broadcast(sizes), "model_id").groupBy("model_id", tenth.alias("tenth"))
                    .agg(F.count(F.lit(1)).alias("leads"), F.count_if(F.col("converted") == 1).alias("conversions"),
                         F.min("probability").alias("min_probability")))
    model = Window.partitionBy("model_id")  # at most ten rows each
    so_far = F.sum("conversions").over(model.orderBy("tenth").rowsBetween(Window.unboundedPreceding, 0))
    return tenths.withColumn("captured", F.try_divide(so_far.cast("double"), F.sum("conversions").over(model)))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements for the default model (smallest id): cleaning as in the
# offline recipe, lead source bucketed to the model's levels, and the log-odds
# summed from the coefficient table by correlated lookups.

_NUMERIC_CLEANED = ["do_not_email", "do_not_call", "converted", "total_visits", "total_time_spent_on_website",
                    "page_views_per_visit", *FLAG_COLUMNS[2:], *ORDINAL_COLUMNS,
                    "asymmetrique_activity_score", "asymmetrique_profile_score"]
_TEXT_CLEANED = ["lead_origin", "last_activity", "country", "specialization", "how_did_you_hear_about_x_education",
                 "what_is_your_current_occupation", "what_matters_most_to_you_in_choosing_a_course",
                 "lead_profile", "city", "last_notable_activity", "sales_notes"]


def _scored_sql(where: str = "") -> str:
    assert CLEAN_LEADS_FULL_SQL.endswith(" FROM leads")
    cleaned = (CLEAN_LEADS_FULL_SQL[: -len(" FROM leads")]
               + ", lead_number AS _lead_number, lead_source AS _raw_source FROM leads" + where)
    numeric_terms = " + ".join(
        f"coalesce((SELECT weight FROM mc WHERE feature = '{c}' AND level IS NULL), 0) * "
        f"coalesce(CAST(cl.{c} AS DOUBLE), (SELECT center FROM mc WHERE feature = '{c}' AND level IS NULL), 0)"
        for c in _NUMERIC_CLEANED)
    text_terms = " + ".join(
        f"coalesce((SELECT weight FROM mc WHERE feature = '{c}' AND level = cl.{c}), 0)" for c in _TEXT_CLEANED)
    src = ("CASE WHEN contains(lower(CASE WHEN _raw_source IN ('google', 'Pay per Click Ads') THEN 'Google' "
           "WHEN _raw_source = 'Live Chat' THEN 'Olark Chat' WHEN _raw_source = 'bing' THEN 'Organic Search' "
           "ELSE _raw_source END), 'blog') THEN 'Referral Sites' ELSE CASE WHEN _raw_source IN ('google', "
           "'Pay per Click Ads') THEN 'Google' WHEN _raw_source = 'Live Chat' THEN 'Olark Chat' "
           "WHEN _raw_source = 'bing' THEN 'Organic Search' ELSE _raw_source END END")
    return f"""
WITH mc AS (SELECT DISTINCT * FROM model_coefficients
            WHERE model_id = (SELECT min(model_id) FROM model_coefficients)),
cl AS ({cleaned}),
b AS (SELECT cl.*, CASE WHEN {src} IN (SELECT level FROM mc WHERE feature = 'lead_source') THEN {src}
                        ELSE 'Other' END AS _bucket FROM cl),
z AS (SELECT b.*, (SELECT weight FROM mc WHERE feature = '(intercept)')
        + {numeric_terms.replace('cl.', 'b.')}
        + {text_terms.replace('cl.', 'b.')}
        + coalesce((SELECT weight FROM mc WHERE feature = 'lead_source' AND level = b._bucket), 0) AS _z FROM b),
scored AS (SELECT (SELECT min(model_id) FROM model_coefficients) AS model_id, _lead_number AS lead_number,
             updated_at, converted, 1 / (1 + exp(-_z)) AS probability,
             CAST(CASE WHEN 1 / (1 + exp(-_z)) >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction FROM z)"""


BATCH_SCORE_SQL = _scored_sql() + " SELECT lead_number, updated_at, probability, prediction FROM scored"

ACCURACY_SQL = _scored_sql() + """
SELECT model_id, count(*) AS rows, count(*) FILTER (WHERE converted = prediction) AS correct,
       count(*) FILTER (WHERE converted = prediction) / count(*) AS accuracy
FROM scored WHERE converted IS NOT NULL GROUP BY model_id"""

F1_SCORE_SQL = _scored_sql() + """,
c AS (SELECT model_id, count(*) FILTER (WHERE converted = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE converted <> 1 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE converted = 1 AND prediction <> 1) AS fn
      FROM scored WHERE converted IS NOT NULL GROUP BY model_id)
SELECT model_id, tp, fp, fn, CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM c"""

CONFUSION_MATRIX_SQL = _scored_sql() + """,
g AS (SELECT CAST(l AS BIGINT) AS label, CAST(p AS INTEGER) AS predicted FROM range(2) a(l), range(2) b(p))
SELECT (SELECT min(model_id) FROM model_coefficients) AS model_id, g.label, g.predicted,
       (SELECT count(*) FROM scored s WHERE s.converted = g.label AND s.prediction = g.predicted) AS rows
FROM g"""

ROC_AUC_SQL = _scored_sql() + """,
d AS (SELECT model_id, probability, count(*) FILTER (WHERE converted = 1) AS pos,
             count(*) FILTER (WHERE converted = 0) AS neg
      FROM scored WHERE converted IN (0, 1) GROUP BY model_id, probability),
r AS (SELECT *, sum(neg) OVER (PARTITION BY model_id ORDER BY probability ROWS BETWEEN UNBOUNDED PRECEDING
             AND 1 PRECEDING) AS below FROM d)
SELECT model_id, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (coalesce(below, 0) + neg / 2)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY model_id"""

SCORE_TIERS_SQL = _scored_sql() + """,
t AS (SELECT CASE WHEN probability >= 0.7 THEN 'High' WHEN probability >= 0.4 THEN 'Medium' ELSE 'Low' END AS tier,
             converted FROM scored),
k AS (SELECT * FROM (VALUES ('High'), ('Medium'), ('Low')) v(tier))
SELECT (SELECT min(model_id) FROM model_coefficients) AS model_id, k.tier, count(t.tier) AS leads,
       count(t.converted) AS labeled, count(*) FILTER (WHERE t.converted = 1) AS conversions,
       CASE WHEN count(t.converted) = 0 THEN NULL ELSE count(*) FILTER (WHERE t.converted = 1) / count(t.converted) END
         AS conversion_rate
FROM k LEFT JOIN t USING (tier) GROUP BY k.tier"""

LATEST_MODEL_VERSION_SQL = """
WITH cur AS (SELECT * FROM model_registry QUALIFY row_number() OVER (PARTITION BY model_path
             ORDER BY recorded_at DESC, model_id DESC) = 1),
top AS (SELECT model_id FROM cur ORDER BY recorded_at DESC, model_id DESC LIMIT 1)
SELECT model_path, model_id, training_date, metrics.accuracy AS accuracy, metrics.f1_score AS f1_score,
       metrics.auc AS auc, triggered_by, model_id = (SELECT model_id FROM top) AS is_latest FROM cur"""

RUN_LOG_METRICS_SQL = """
SELECT model_id, training_date, metric, value FROM (
  SELECT model_id, training_date, 'accuracy' AS metric, metrics.accuracy AS value FROM model_registry
  UNION ALL SELECT model_id, training_date, 'f1_score', metrics.f1_score FROM model_registry
  UNION ALL SELECT model_id, training_date, 'auc', metrics.auc FROM model_registry)
WHERE value IS NOT NULL"""

SELECT_BEST_MODEL_SQL = """
SELECT model_id, model_path, training_date, metrics.auc AS auc FROM model_registry
WHERE metrics.auc > 0 ORDER BY metrics.auc DESC, recorded_at, model_id LIMIT 1"""

CLASSIFICATION_REPORT_SQL = _scored_sql() + """,
c AS (SELECT model_id, count(*) AS n, count(*) FILTER (WHERE converted = prediction) AS correct,
             count(*) FILTER (WHERE converted = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE converted = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE converted = 0) AS s0, count(*) FILTER (WHERE converted = 1) AS s1,
             count(*) FILTER (WHERE prediction = 0) AS pr0, count(*) FILTER (WHERE prediction = 1) AS pr1
      FROM scored WHERE converted IS NOT NULL GROUP BY model_id),
m AS (SELECT model_id, n, correct, s0, s1,
             CASE WHEN pr0 = 0 THEN 0 ELSE tn / pr0 END AS p0, CASE WHEN s0 = 0 THEN 0 ELSE tn / s0 END AS r0,
             CASE WHEN pr1 = 0 THEN 0 ELSE tp / pr1 END AS p1, CASE WHEN s1 = 0 THEN 0 ELSE tp / s1 END AS r1
      FROM c),
g AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS g0,
             CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS g1 FROM m)
SELECT model_id, '0' AS name, p0 AS precision, r0 AS recall, g0 AS f1, s0 AS support FROM g
UNION ALL SELECT model_id, '1', p1, r1, g1, s1 FROM g
UNION ALL SELECT model_id, 'accuracy', NULL, NULL, correct / n, n FROM g
UNION ALL SELECT model_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (g0 + g1) / 2, n FROM g
UNION ALL SELECT model_id, 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
                 (g0 * s0 + g1 * s1) / (s0 + s1), n FROM g"""


def _attributions_sql() -> str:
    parts = []
    for c in _NUMERIC_CLEANED:
        parts.append(
            f"SELECT '{c}' AS feature, (SELECT weight FROM mc WHERE feature = '{c}' AND level IS NULL) * "
            f"(coalesce(CAST({c} AS DOUBLE), (SELECT center FROM mc WHERE feature = '{c}' AND level IS NULL)) - "
            f"(SELECT center FROM mc WHERE feature = '{c}' AND level IS NULL)) AS contrib FROM b "
            f"WHERE EXISTS (SELECT 1 FROM mc WHERE feature = '{c}' AND level IS NULL)")
    for c in _TEXT_CLEANED + ["_bucket"]:
        f = "lead_source" if c == "_bucket" else c
        parts.append(
            f"SELECT '{f}' AS feature, a - avg(a) OVER () AS contrib FROM (SELECT "
            f"coalesce((SELECT weight FROM mc WHERE feature = '{f}' AND level = b.{c}), 0) AS a FROM b) "
            f"WHERE EXISTS (SELECT 1 FROM mc WHERE feature = '{f}' AND level IS NOT NULL)")
    return (_scored_sql().split(",\nz AS (")[0] + ", e AS (" + " UNION ALL ".join(parts) + ")\n"
            "SELECT (SELECT min(model_id) FROM model_coefficients) AS model_id, feature, avg(abs(contrib)) AS mean_abs, "
            "avg(contrib) AS mean FROM e GROUP BY feature")


LINEAR_ATTRIBUTIONS_SQL = _attributions_sql()
