"""Scoring with published logistic models stored as coefficient rows.

A model is rows of ``(model_id, feature, level, weight, center)``: the
intercept, numeric features (weight and training mean) and categorical levels
(one weight per level). Its coefficients are fitted state, bounded by the
model's size, not by the data: they are read once and compiled into one native
expression per model, so scoring is a map-only projection inside whole-stage
codegen with no join and no shuffle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions import presets as P
from leadlens.operators.cleaning import clean_full

INTERCEPT = "(intercept)"


@dataclass
class LinearModel:
    model_id: int
    intercept: float = 0.0
    numeric: dict[str, tuple[float, float]] = field(default_factory=dict)   # feature -> (weight, center)
    levels: dict[str, dict[str, float]] = field(default_factory=dict)       # feature -> level -> weight

    def source_levels(self) -> list[str]:
        return sorted(self.levels.get("lead_source", {}))

    # ------------------------------------------------------------------ expressions
    def numeric_value(self, df: DataFrame, feature: str) -> Column:
        center = self.numeric[feature][1]
        if feature not in df.columns:
            return F.lit(center)
        return F.coalesce(F.col(feature).cast("double"), F.lit(center))

    def level_weight(self, df: DataFrame, feature: str, value: Column | None = None) -> Column:
        if value is None:
            if feature not in df.columns:
                return F.lit(0.0)
            value = F.col(feature)
        weights = self.levels.get(feature)
        if not weights:
            return F.lit(0.0)
        # One constant map however many levels there are; it is parsed once, when the query is planned.
        by_level = F.from_json(F.lit(json.dumps(weights)), "map<string,double>")
        return F.coalesce(F.try_element_at(by_level, value), F.lit(0.0))

    def logit(self, df: DataFrame, overrides: dict[str, Column] | None = None) -> Column:
        """Log-odds of each row; ``overrides`` supplies categorical values by feature."""
        overrides = overrides or {}
        z = F.lit(self.intercept)
        for f in self.numeric:
            z = z + F.lit(self.numeric[f][0]) * self.numeric_value(df, f)
        for f in self.levels:
            z = z + self.level_weight(df, f, overrides.get(f))
        return z


def load_models(coefficients: DataFrame, model_ids: list[int] | None = None) -> list[LinearModel]:
    """Read published models from the coefficient table (repeated rows count once)."""
    rows = coefficients
    if model_ids is not None:
        rows = rows.where(F.col("model_id").isin(model_ids))
    rows = rows.select("model_id", "feature", "level", "weight", "center").distinct()
    models: dict[int, LinearModel] = {}
    for r in rows.collect():
        m = models.setdefault(int(r["model_id"]), LinearModel(int(r["model_id"])))
        if r["feature"] == INTERCEPT:
            m.intercept = float(r["weight"])
        elif r["level"] is None:
            m.numeric[r["feature"]] = (float(r["weight"]), float(r["center"] or 0.0))
        else:
            m.levels.setdefault(r["feature"], {})[r["level"]] = float(r["weight"])
    return [models[k] for k in sorted(models)]


def probability(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def prediction(p: Column, threshold: float = 0.5) -> Column:
    return F.when(p >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def prepare(raw: DataFrame, model: LinearModel) -> DataFrame:
    """Clean raw leads for a model: the offline recipe, with the lead source bucketed
    to the model's own source levels instead of a fitted top-k list."""
    return clean_full(raw, None, strict=False, source_levels=model.source_levels(), keep_identifiers=True)


def score(raw: DataFrame, model: LinearModel, keep: list) -> DataFrame:
    """``keep`` columns plus ``probability`` and ``prediction`` for every row."""
    prepared = prepare(raw, model)
    p = probability(model.logit(prepared))
    return prepared.select(*keep, p.alias("probability")).withColumn("prediction", prediction(F.col("probability")))


def score_many(raw: DataFrame, models: list[LinearModel], keep: list) -> DataFrame:
    """Score every row with every model in one scan: one row per (row, model).

    All models share one cleaned projection; only the lead source bucket differs
    per model (each model's own levels), so it is recomputed per model from the
    raw source. Per-model results are stacked with an ``explode`` of a small
    array (one entry per model).
    """
    from leadlens.functions import cleaning as C
    has_source = "lead_source" in raw.columns
    src = raw.withColumn("_raw_source", F.col("lead_source")) if has_source else raw
    cleaned = clean_full(src, None, strict=False, source_levels=[], keep_identifiers=True)
    items = []
    for m in models:
        overrides = {}
        if has_source:
            overrides["lead_source"] = C.bucket_top_values(C.cleaned_lead_source(F.col("_raw_source")),
                                                           m.source_levels())
        items.append(F.struct(F.lit(m.model_id).cast("bigint").alias("model_id"),
                              probability(m.logit(cleaned, overrides)).alias("probability")))
    out = cleaned.select(*keep, F.explode(F.array(*items)).alias("_s"))
    names = [c for c in out.columns if c != "_s"]
    return out.select(*names, "_s.model_id", "_s.probability").withColumn(
        "prediction", prediction(F.col("probability")))


def tier(p: Column, high: float = P.TIER_HIGH, medium: float = P.TIER_MEDIUM) -> Column:
    return F.when(p >= high, F.lit("High")).when(p >= medium, F.lit("Medium")).otherwise(F.lit("Low"))


def explain(raw: DataFrame, model: LinearModel, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``probability``, ``base`` and ``reasons``: what each feature adds to a row's log-odds.

    Contributions are those of :func:`attributions`, greatest first by absolute value
    to nine decimals, then by feature name. With ``base``, the log-odds of an average
    row, they add up to the row's log-odds. The mean weights of all categorical features
    come from one aggregate over the rows.
    """
    prepared = prepare(raw, model)
    means = [F.coalesce(F.avg(model.level_weight(prepared, f)), F.lit(0.0)) for f in model.levels]
    means = dict(zip(model.levels, prepared.agg(*means).first() if means else (), strict=True))
    parts = {f: F.lit(w) * (model.numeric_value(prepared, f) - F.lit(c)) for f, (w, c) in model.numeric.items()}
    parts |= {f: model.level_weight(prepared, f) - F.lit(mean) for f, mean in means.items()}
    reasons = F.array(*[F.struct((-F.round(F.abs(part), 9)).alias("place"), F.lit(f).alias("feature"),
                                 part.alias("contribution")) for f, part in parts.items()])
    base = model.intercept + sum(w * c for w, c in model.numeric.values()) + sum(means.values())
    reasons = F.transform(F.array_sort(reasons), lambda r: F.struct(r["feature"].alias("feature"),
                                                                    r["contribution"].alias("contribution")))
    return prepared.select(*keep, probability(model.logit(prepared)).alias("probability"), F.lit(base).alias("base"),
                           reasons.alias("reasons"))


def attributions(raw: DataFrame, model: LinearModel) -> DataFrame:
    """Mean absolute and mean log-odds contribution of each feature, independent features.

    Numeric: ``w (x - center)``, x imputed with its center. Categorical: the
    row's level weight minus its mean over all rows. One scan: numeric
    contributions are summed directly; a categorical weight takes only as many
    values as the feature has levels (plus 0), so it is counted per value and
    centred afterwards on that small table.
    """
    prepared = prepare(raw, model)
    items = []
    for f, (w, c) in model.numeric.items():
        contrib = F.lit(w) * (model.numeric_value(prepared, f) - F.lit(c))
        items.append(F.struct(F.lit(f).alias("feature"), F.lit(None).cast("double").alias("level_weight"),
                              contrib.alias("contrib")))
    for f in model.levels:
        items.append(F.struct(F.lit(f).alias("feature"), model.level_weight(prepared, f).alias("level_weight"),
                              F.lit(None).cast("double").alias("contrib")))
    e = prepared.select(F.explode(F.array(*items)).alias("e")).select("e.*")
    g = e.groupBy("feature", "level_weight").agg(F.count(F.lit(1)).alias("rows"),
                                                   F.sum("contrib").alias("s"),
                                                   F.sum(F.abs("contrib")).alias("sa"))
    tot = g.groupBy("feature").agg(
        F.sum("rows").alias("n"),
        (F.sum(F.col("rows") * F.col("level_weight")) / F.sum("rows")).alias("wbar"),
        F.sum("s").alias("s"), F.sum("sa").alias("sa"))
    cat = g.where(F.col("level_weight").isNotNull()).join(tot.select("feature", "wbar", "n"), "feature") \
           .groupBy("feature").agg((F.sum(F.col("rows") * F.abs(F.col("level_weight") - F.col("wbar")))
                                    / F.first("n")).alias("cat_abs"),
                                   (F.sum(F.col("rows") * (F.col("level_weight") - F.col("wbar")))
                                    / F.first("n")).alias("cat_mean"))
    out = tot.join(cat, "feature", "left")
    return out.select(F.lit(model.model_id).cast("bigint").alias("model_id"), "feature",
                      F.coalesce("cat_abs", F.col("sa") / F.col("n")).alias("mean_abs"),
                      F.coalesce("cat_mean", F.col("s") / F.col("n")).alias("mean"))
