"""Fitted feature operators: mean and mode imputation, one-hot encoding, the
feature layout, and the stratified train/test split.

Fitting reads each statistic in one aggregate over all columns at once (a job
count that does not grow with the number of columns). The categories of all columns
are a stored table of (column, category, slot). Rows find their slots by joining it, so
categories never pass through the driver; only one mean, mode and size per column do.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions import cleaning as C
from leadlens.operators.scan import running_sums
from leadlens.session import new_work_dir, reliable_checkpoint

FEATURES = "features"
CATEGORY_SCHEMA = "column_name string, category string, slot int, rows bigint"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# --------------------------------------------------------------------------- statistics

def numeric_fill_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric column: mean of present values (as double), null count, dropped flag."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, mean double, filled bigint, dropped boolean")
    aggs = []
    for c in columns:
        v = F.col(_q(c)).cast("double")
        v = F.when(F.isnan(v), None).otherwise(v)
        aggs += [F.avg(v).alias(f"m{len(aggs)}"), F.count_if(v.isNull()).alias(f"m{len(aggs) + 1}")]
    row = df.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"m{2 * i}").alias("mean"),
                      F.col(f"m{2 * i + 1}").alias("filled")) for i, c in enumerate(columns)]
    out = row.select(F.explode(F.array(*items)).alias("r")).select("r.*")
    return out.withColumn("dropped", F.col("mean").isNull())


def category_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, rows) of all categorical columns, nulls included, in one scan."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, value string, rows bigint")
    long = df.select(*[F.col(_q(c)) for c in columns]).unpivot([], columns, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def modes_of(counts: DataFrame, columns: list[str]) -> DataFrame:
    """Per categorical column: most frequent value (smallest on a tie), its count, null count."""
    per = counts.groupBy("column_name").agg(
        F.max(F.when(F.col("value").isNull(), F.col("rows"))).alias("filled"),
        F.min_by(F.struct("value", "rows"),
                 F.when(F.col("value").isNotNull(), F.struct((-F.col("rows")).alias("k"), F.col("value")))
                 ).alias("best"))
    kinds = counts.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = kinds.join(per, "column_name", "left")
    return out.select("column_name", F.col("best.value").alias("mode"),
                      F.coalesce(F.col("best.rows"), F.lit(0)).cast("bigint").alias("mode_rows"),
                      F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"))


def categorical_fill_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """:func:`modes_of` the categorical ``columns`` of ``df``."""
    return modes_of(category_counts(df, columns), columns)


def category_slots(counts: DataFrame, modes: DataFrame) -> DataFrame:
    """(column_name, category, slot, rows) of each column's categories, nulls counted as its mode.

    Slots are ranks in ascending code-point order, computed with distributed
    running counts, so a large vocabulary never passes through one task.
    """
    filled = counts.where(F.col("value").isNotNull()).join(F.broadcast(modes), "column_name")   # one row per column
    rows = F.col("rows") + F.when(F.col("value") == F.col("mode"), F.col("filled")).otherwise(0)
    filled = filled.select("column_name", F.col("value").alias("category"), rows.alias("rows"), F.lit(1).alias("_one"))
    ranked = running_sums(filled, ["column_name"], "category", ["_one"])
    return ranked.select("column_name", "category", (F.col("_one_cum") - 1).cast("int").alias("slot"), "rows")


# --------------------------------------------------------------------------- fitted layout

@dataclass
class FeatureLayout:
    """Fitted feature step: fill values, the stored categories and the order of vector slots.

    Numeric columns come first, then one block of slots per categorical column. The
    categories of column number ``i`` lie in ``<folder>/categories/place=<i>``.
    """

    folder: str
    numeric: list[str] = field(default_factory=list)           # kept numeric columns, in order
    means: dict[str, float] = field(default_factory=dict)
    categorical: list[str] = field(default_factory=list)
    modes: dict[str, str | None] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)        # categories per column
    dropped: list[str] = field(default_factory=list)

    def categories(self, spark: SparkSession) -> DataFrame:
        """The stored (column_name, category, slot, rows); slots count from 0 within each column."""
        return spark.read.schema(CATEGORY_SCHEMA).parquet(f"{self.folder}/categories").drop("place")

    def slots(self, spark: SparkSession) -> DataFrame:
        """Every vector slot: slot, source_column and category (null for numeric columns)."""
        first, offsets = len(self.numeric), []
        for c in self.categorical:
            offsets.append((c, first))
            first += self.sizes[c]
        schema = "slot int, source_column string, category string"
        numeric = spark.createDataFrame([(i, c, None) for i, c in enumerate(self.numeric)], schema)
        starts = spark.createDataFrame(offsets, "column_name string, first int")
        blocks = self.categories(spark).join(F.broadcast(starts), "column_name")   # one row per column
        return numeric.unionByName(blocks.select((F.col("first") + F.col("slot")).alias("slot"),
                                                 F.col("column_name").alias("source_column"), "category"))

    @property
    def width(self) -> int:
        """Slots of a vector."""
        return len(self.numeric) + sum(self.sizes.values())

    def rare_slots(self, spark: SparkSession, most: int) -> np.ndarray:
        """Vector slots of the categories with at most ``most`` rows, in the column that has most categories."""
        if not any(self.sizes.values()):
            return np.empty(0, np.int64)
        widest = max(self.categorical, key=lambda c: self.sizes[c])
        before = self.categorical[:self.categorical.index(widest)]
        frequent = self.categories(spark).where((F.col("column_name") == widest) & (F.col("rows") > most)).select("slot")
        slots = np.setdiff1d(np.arange(self.sizes[widest]), frequent.toArrow()["slot"].to_numpy())
        return len(self.numeric) + sum(self.sizes[c] for c in before) + slots

    def _encoder(self) -> Pipeline:
        filled = [c for c in self.categorical if self.sizes[c]]
        encoder = OneHotEncoder(inputCols=[f"__slot_{c}" for c in filled], outputCols=[f"__ohe_{c}" for c in filled],
                                handleInvalid="keep", dropLast=True)
        inputs = [f"__num_{c}" for c in self.numeric] + [f"__ohe_{c}" for c in filled]
        assembler = VectorAssembler(inputCols=inputs, outputCol=FEATURES, handleInvalid="keep")
        return Pipeline(stages=[encoder, assembler] if filled else [assembler])

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each row's vector. Missing values take the fill values, unseen categories add nothing.

        Spark compares the stored size of each column's categories with its broadcast
        threshold: small ones are broadcast, a large vocabulary is joined by a shuffle.
        """
        def given(c: str, kind: str) -> F.Column:
            return F.col(_q(c)).try_cast(kind) if c in df.columns else F.lit(None).cast(kind)

        numbers = {c: given(c, "double") for c in self.numeric}
        out = df.withColumns({f"__num_{c}": F.coalesce(F.when(~F.isnan(v), v), F.lit(self.means[c])) for c, v in numbers.items()}
                             | {f"__cat_{c}": F.coalesce(given(c, "string"), F.lit(self.modes[c])) for c in self.categorical})
        for place, c in enumerate(self.categorical):
            if not self.sizes[c]:
                continue
            known = df.sparkSession.read.schema("category string, slot int").parquet(f"{self.folder}/categories/place={place}")
            known = known.select(F.col("category").alias(f"__known_{c}"), F.col("slot").alias(f"__found_{c}"))
            out = out.join(known, F.col(_q(f"__cat_{c}")) == F.col(_q(f"__known_{c}")), "left")
            # The size of the block goes with the column, so that the encoder need not look for it in the data.
            slot = F.coalesce(F.col(_q(f"__found_{c}")), F.lit(self.sizes[c])).cast("double")
            size = {"ml_attr": {"type": "nominal", "num_vals": self.sizes[c]}}
            out = out.withColumn(f"__slot_{c}", slot.alias(f"__slot_{c}", metadata=size))
            out = out.drop(f"__known_{c}", f"__found_{c}")
        return self._encoder().fit(out).transform(out)

    def save(self, spark: SparkSession, folder: str) -> FeatureLayout:
        """Write the whole layout to a new folder."""
        if self.categorical:
            spark.read.parquet(f"{self.folder}/categories").write.partitionBy("place").parquet(f"{folder}/categories")
        state = {k: v for k, v in asdict(self).items() if k != "folder"}
        spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.json(f"{folder}/state")
        return FeatureLayout(folder, **state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureLayout:
        return cls(folder, **json.loads(spark.read.json(f"{folder}/state").first()["state"]))


def fit_layout(df: DataFrame, label: str | None = None, exclude: tuple[str, ...] = ()) -> FeatureLayout:
    """Fit imputation and encoding on ``df``: numerics (mean-filled) first, then
    one-hot blocks of mode-filled categoricals, other types dropped.

    The categories are stored in a new folder under the checkpoint root.
    """
    spark = df.sparkSession
    cols = [f for f in df.schema.fields if f.name != label and f.name not in exclude]
    numeric = [f.name for f in cols if C.column_role(f.dataType) == "numeric"]
    categorical = [f.name for f in cols if C.column_role(f.dataType) == "categorical"]
    nums = {r["column_name"]: r for r in numeric_fill_values(df, numeric).collect()}
    kept = [c for c in numeric if not nums[c]["dropped"]]
    layout = FeatureLayout(new_work_dir(spark, "features"), kept, {c: float(nums[c]["mean"]) for c in kept}, categorical,
                           dropped=[c for c in numeric if nums[c]["dropped"]])
    if categorical:
        counts = reliable_checkpoint(category_counts(df, categorical))
        modes = modes_of(counts, categorical)
        rows = modes.collect()   # one per column
        modes = spark.createDataFrame(rows, modes.schema)
        places = spark.createDataFrame(list(enumerate(categorical)), "place int, column_name string")
        slots = category_slots(counts, modes).join(F.broadcast(places), "column_name")   # one row per column
        slots.write.partitionBy("place").parquet(f"{layout.folder}/categories")
        layout.modes = {r["column_name"]: r["mode"] for r in rows}
        found = layout.categories(spark).groupBy("column_name").count().collect()
        layout.sizes = dict.fromkeys(categorical, 0) | {r["column_name"]: r["count"] for r in found}
    return layout


# --------------------------------------------------------------------------- split

#: Leading bits of the hash for which a split counts rows: at most so many numbers per class reach the driver.
SPLIT_BITS = 12


def test_quotas(class_counts: dict[int, int], test_fraction: float = 0.2) -> dict[int, int]:
    """Test rows per class: ceil(f n) in total, shared by largest remainder (ties to the smaller label)."""
    n = sum(class_counts.values())
    total = math.ceil(test_fraction * n - 1e-9)
    exact = {k: total * v / n for k, v in class_counts.items()} if n else {}
    quota = {k: math.floor(x) for k, x in exact.items()}
    left = total - sum(quota.values())
    for k in sorted(exact, key=lambda k: (-(exact[k] - quota[k]), k))[:left]:
        quota[k] += 1
    return quota


def row_key(df: DataFrame, columns: list[str] | None = None) -> F.Column:
    """A stable 256-bit key of a row's values: each with its length, so that neither nulls nor separators shift them."""
    parts = []
    for c in columns or df.columns:
        value = F.unix_micros(_q(c)) if df.schema[c].dataType.typeName() == "timestamp" else F.col(_q(c))
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def with_row_keys(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Attach ``name``: unique per row, independent of partitioning.

    Identical rows are told apart by an occurrence number; they are
    interchangeable, so which copy gets which number does not change any result.
    """
    from pyspark.sql.window import Window
    h = row_key(df)
    keyed = df.withColumn("_h", h)
    w = Window.partitionBy("_h").orderBy(F.lit(1))
    keyed = keyed.withColumn("_occ", F.row_number().over(w))
    return keyed.withColumn(name, F.sha2(F.concat_ws(":", F.col("_h").cast("string"),
                                                      F.col("_occ").cast("string")), 256)).drop("_h", "_occ")


def stratified_split(df: DataFrame, label: str, seed: int = 42,
                     test_fraction: float = 0.2) -> tuple[DataFrame, dict[int, int], dict[int, int]]:
    """Tag each row ``is_test`` so each class gets its exact quota of test rows.

    A seeded hash of the row's values orders each class, and its first ``quota`` rows are
    the test side. Rows are counted per leading bits of the hash; all but those with
    the bits at which the quota is reached are then tagged by comparing numbers, where
    they are. Only these few are ranked, repeated rows as one with a count.
    Returns the tagged frame, class counts and quotas.
    """
    order = F.xxhash64(F.lit(seed), *[F.col(_q(c)) for c in df.columns])
    hashed = df.withColumn("_order", order).withColumn("_bits", F.shiftrightunsigned("_order", 64 - SPLIT_BITS).cast("int"))
    per: dict[int, dict[int, int]] = {}
    for r in hashed.groupBy(F.col(label).cast("bigint").alias("label"), "_bits").count().collect():
        per.setdefault(r["label"], {})[r["_bits"]] = r["count"]
    counts = {k: sum(v.values()) for k, v in sorted(per.items())}
    quotas = test_quotas(counts, test_fraction)
    cuts = []
    for k, quota in quotas.items():
        for bits in sorted(per[k]):
            if quota < per[k][bits]:
                break
            quota -= per[k][bits]
        else:
            bits += 1
        cuts.append((k, bits, quota))
    # One row per class.
    table = F.broadcast(df.sparkSession.createDataFrame(cuts, "_label bigint, _cut int, _left bigint"))
    hashed = hashed.join(table, F.col(_q(label)).cast("bigint") == F.col("_label"))
    columns = [F.col(_q(c)) for c in df.columns]
    clear = hashed.where("_bits <> _cut OR _left = 0").select(*columns, (F.col("_bits") < F.col("_cut")).alias("is_test"))
    at_cut = hashed.where("_bits = _cut AND _left > 0").groupBy("_label", "_left", "_order", *columns).agg(
        F.count(F.lit(1)).alias("_copies"))
    at_cut = at_cut.withColumn("_place", F.struct("_order", *columns))
    ranked = running_sums(at_cut, ["_label"], "_place", ["_copies"])
    tested = F.col("_left") - (F.col("_copies_cum") - F.col("_copies"))
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))
    ranked = ranked.select(*columns, tested.alias("_tested"), copies.alias("_copy"))
    return clear.unionByName(ranked.select(*columns, (F.col("_copy") <= F.col("_tested")).alias("is_test"))), counts, quotas
