"""Distribution drift between a baseline and a current table.

Everything starts from one shared count table
``(column_name, value_text, value_num, baseline_count, current_count)``, built
in a single scan: each row is exploded into one entry per compared column and
counted with a partial/final aggregate (combined map-side), so the shuffle
carries distinct values, not rows. Every test reads only that table:

* test selection, chi-square, z-test and Jensen-Shannon are per-column
  aggregates of it;
* Kolmogorov-Smirnov and Wasserstein need running sums over sorted values,
  done by :func:`leadlens.operators.scan.running_sums` (range-partitioned, so a
  column with millions of distinct values is spread over many tasks);
* p-values are computed on the one-row-per-column result by pandas UDFs.

Rules and thresholds are parameters (:class:`DriftRules`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.distributions import chi2_sf_udf, kolmogorov_sf_udf, normal_two_sided_udf
from leadlens.operators.scan import running_sums
from leadlens.session import reliable_checkpoint

TEST_KS = "ks"
TEST_CHI2 = "chi_square"
TEST_Z = "z_test"
TEST_WASSERSTEIN = "wasserstein"
TEST_JS = "jensen_shannon"


@dataclass(frozen=True)
class DriftRules:
    """Test choice and thresholds (defaults follow the common drift preset)."""

    small_sample: int = 1000          # n at or below this uses the small-sample tests
    continuous_min_distinct: int = 5  # numeric with more distinct values is continuous
    categorical_min_distinct: int = 2  # above this, chi-square instead of z-test
    p_threshold: float = 0.05
    distance_threshold: float = 0.1
    min_std: float = 0.001
    dataset_share: float = 0.5


@dataclass
class DriftColumns:
    """Compared columns split by kind; ``untested`` ones are reported but not counted."""

    text: list[str] = field(default_factory=list)
    numeric: list[str] = field(default_factory=list)
    untested: list[str] = field(default_factory=list)

    @property
    def compared(self) -> list[str]:
        return self.text + self.numeric


def _kind(dt: T.DataType) -> str:
    if isinstance(dt, T.StringType):
        return "text"
    if isinstance(dt, T.NumericType):
        return "numeric"
    return "other"


def split_columns(baseline_schema: T.StructType, current_schema: T.StructType,
                  columns: list[str]) -> DriftColumns:
    """Classify shared columns; a column of different kinds on the two sides is untested."""
    b = {f.name: _kind(f.dataType) for f in baseline_schema.fields}
    c = {f.name: _kind(f.dataType) for f in current_schema.fields}
    out = DriftColumns()
    for name in columns:
        kb, kc = b.get(name), c.get(name)
        if kb == kc == "text":
            out.text.append(name)
        elif kb == kc == "numeric":
            out.numeric.append(name)
        else:
            out.untested.append(name)
    return out


def _entries(cols: DriftColumns) -> Column:
    """Per row, one (column_name, value_text, value_num) entry per compared column."""
    items = []
    for name in cols.text:
        items.append(F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").alias("value_text"),
                              F.lit(None).cast("double").alias("value_num")))
    for name in cols.numeric:
        v = F.col(f"`{name}`").cast("double")
        v = F.when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(None)).otherwise(v)
        items.append(F.struct(F.lit(name).alias("column_name"), F.lit(None).cast("string").alias("value_text"),
                              v.alias("value_num")))
    return F.array(*items)


def value_counts(pair: DataFrame, cols: DriftColumns, side_col: str = "_side") -> DataFrame:
    """The shared count table from one DataFrame holding both sides.

    ``side_col`` is 0 for baseline rows and 1 for current rows. Missing, NaN and
    infinite values are removed per column.
    """
    if not cols.compared:
        return pair.sparkSession.createDataFrame(
            [], "column_name string, value_text string, value_num double, "
                "baseline_count bigint, current_count bigint")
    e = pair.select(F.col(side_col).alias("_s"), F.explode(_entries(cols)).alias("e"))
    e = e.select("_s", "e.*").where(F.col("value_text").isNotNull() | F.col("value_num").isNotNull())
    return (e.groupBy("column_name", "value_text", "value_num")
             .agg(F.count_if(F.col("_s") == 0).alias("baseline_count"),
                  F.count_if(F.col("_s") == 1).alias("current_count")))


def column_stats(counts: DataFrame, cols: DriftColumns, rules: DriftRules = DriftRules()) -> DataFrame:
    """Per compared column: kind, n, m, u and the selected test (NULL when a side is empty)."""
    spark = counts.sparkSession
    kinds = spark.createDataFrame([(c, False) for c in cols.text] + [(c, True) for c in cols.numeric],
                                  "column_name string, is_numeric boolean")
    agg = counts.groupBy("column_name").agg(F.sum("baseline_count").alias("n"),
                                            F.sum("current_count").alias("m"),
                                            F.count(F.lit(1)).alias("u"))
    s = kinds.join(agg, "column_name", "left").select(
        "column_name", "is_numeric",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n", "m", "u")])
    continuous = F.col("is_numeric") & (F.col("u") > rules.continuous_min_distinct)
    small = F.col("n") <= rules.small_sample
    test = (F.when((F.col("n") == 0) | (F.col("m") == 0), F.lit(None))
             .when(small & continuous, F.lit(TEST_KS))
             .when(small & (F.col("u") > rules.categorical_min_distinct), F.lit(TEST_CHI2))
             .when(small, F.lit(TEST_Z))
             .when(continuous, F.lit(TEST_WASSERSTEIN))
             .otherwise(F.lit(TEST_JS)))
    return s.withColumn("test", test.cast("string"))


def _with_shares(counts: DataFrame) -> DataFrame:
    tot = counts.groupBy("column_name").agg(F.sum("baseline_count").alias("n"),
                                            F.sum("current_count").alias("m"),
                                            F.count(F.lit(1)).alias("u"))
    return counts.join(F.broadcast(tot), "column_name")  # one row per column


def _cdf_table(counts: DataFrame, numeric: list[str]) -> DataFrame:
    """Numeric values with inclusive running counts on both sides and the next value."""
    num = counts.where(F.col("column_name").isin(numeric) & F.col("value_num").isNotNull()) \
                .select("column_name", "value_num", "baseline_count", "current_count")
    cum = running_sums(num, ["column_name"], "value_num", ["baseline_count", "current_count"])
    return _with_shares(cum)


def ks_test(counts: DataFrame, cols: DriftColumns, rules: DriftRules = DriftRules(),
            cdf: DataFrame | None = None) -> DataFrame:
    """Two-sample KS statistic and asymptotic p-value for every numeric column with both sides."""
    cdf = cdf if cdf is not None else _cdf_table(counts, cols.numeric)
    c = cdf.where((F.col("n") > 0) & (F.col("m") > 0))
    diff = F.abs(F.col("baseline_count_cum") / F.col("n") - F.col("current_count_cum") / F.col("m"))
    s = c.groupBy("column_name").agg(F.max(diff).alias("statistic"), F.first("n").alias("n"),
                                     F.first("m").alias("m"))
    lam = F.sqrt(F.col("n").cast("double") * F.col("m") / (F.col("n") + F.col("m"))) * F.col("statistic")
    s = s.withColumn("p_value", kolmogorov_sf_udf(lam))
    return s.select("column_name", "statistic", "p_value",
                    (F.col("p_value") <= rules.p_threshold).alias("drifted"))


def wasserstein(counts: DataFrame, cols: DriftColumns, rules: DriftRules = DriftRules(),
                cdf: DataFrame | None = None) -> DataFrame:
    """First Wasserstein distance between the sides, normalized by the baseline's population std."""
    cdf = cdf if cdf is not None else _cdf_table(counts, cols.numeric)
    c = cdf.where((F.col("n") > 0) & (F.col("m") > 0))
    gap = F.coalesce(F.col("next_value_num") - F.col("value_num"), F.lit(0.0))
    area = F.abs(F.col("baseline_count_cum") / F.col("n") - F.col("current_count_cum") / F.col("m")) * gap
    mean = F.sum(F.col("baseline_count") * F.col("value_num")) / F.first("n")
    s = c.groupBy("column_name").agg(F.sum(area).alias("distance"), mean.alias("_mean"))
    dev = (c.join(F.broadcast(s.select("column_name", "_mean")), "column_name")
            .groupBy("column_name")
            .agg(F.sqrt(F.sum(F.col("baseline_count") * F.pow(F.col("value_num") - F.col("_mean"), 2))
                        / F.first("n")).alias("_std")))
    s = s.join(dev, "column_name")
    norm = F.col("distance") / F.greatest(F.col("_std"), F.lit(rules.min_std))
    return s.select("column_name", "distance", norm.alias("normalized"),
                    (norm >= rules.distance_threshold).alias("drifted"))


def chi_square(counts: DataFrame, cols: DriftColumns, rules: DriftRules = DriftRules()) -> DataFrame:
    """Goodness of fit of current counts to baseline shares, for every column with both sides."""
    c = _with_shares(counts).where((F.col("n") > 0) & (F.col("m") > 0))
    exp = F.col("baseline_count").cast("double") * F.col("m") / F.col("n")
    term = F.when(exp > 0, F.pow(F.col("current_count") - exp, 2) / exp).otherwise(F.lit(0.0))
    unseen = F.max(F.when((exp == 0) & (F.col("current_count") > 0), 1).otherwise(0))
    s = c.groupBy("column_name").agg(F.sum(term).alias("statistic"), (F.first("u") - 1).alias("dof"),
                                     unseen.alias("_unseen"))
    p = F.when(F.col("_unseen") == 1, F.lit(0.0)).otherwise(chi2_sf_udf(F.col("statistic"), F.col("dof")))
    s = s.withColumn("p_value", p)
    return s.select("column_name", "statistic", F.col("dof").cast("bigint"), "p_value",
                    (F.col("p_value") < rules.p_threshold).alias("drifted"))


def z_test(counts: DataFrame, cols: DriftColumns, rules: DriftRules = DriftRules()) -> DataFrame:
    """Pooled two-proportion test of the smallest value, for columns with at most two values."""
    c = _with_shares(counts).where((F.col("n") > 0) & (F.col("m") > 0) & (F.col("u") <= 2))
    first = F.min_by(F.struct("baseline_count", "current_count"),
                     F.struct(F.col("value_num"), F.col("value_text")))
    s = c.groupBy("column_name").agg(first.alias("t"), F.first("n").alias("n"), F.first("m").alias("m"))
    p1 = F.col("t.baseline_count") / F.col("n")
    p2 = F.col("t.current_count") / F.col("m")
    p = (F.col("t.baseline_count") + F.col("t.current_count")) / (F.col("n") + F.col("m"))
    degenerate = (p <= 0) | (p >= 1)
    z = F.when(degenerate, F.lit(0.0)).otherwise(
        (p1 - p2) / F.sqrt(p * (1 - p) * (1 / F.col("n") + 1 / F.col("m"))))
    s = s.select("column_name", z.alias("z"), degenerate.alias("_deg"))
    pv = F.when(F.col("_deg"), F.lit(1.0)).otherwise(normal_two_sided_udf(F.col("z")))
    s = s.withColumn("p_value", pv)
    return s.select("column_name", "z", "p_value", (F.col("p_value") < rules.p_threshold).alias("drifted"))


def jensen_shannon(counts: DataFrame, cols: DriftColumns, rules: DriftRules = DriftRules()) -> DataFrame:
    """Jensen-Shannon distance (natural log) of value shares, for every column with both sides."""
    c = _with_shares(counts).where((F.col("n") > 0) & (F.col("m") > 0))
    p = F.col("baseline_count") / F.col("n")
    q = F.col("current_count") / F.col("m")
    mid = (p + q) / 2
    kl = (F.when(p > 0, p * F.log(p / mid)).otherwise(F.lit(0.0))
          + F.when(q > 0, q * F.log(q / mid)).otherwise(F.lit(0.0)))
    s = c.groupBy("column_name").agg(F.sqrt(F.greatest(F.sum(kl) / 2, F.lit(0.0))).alias("distance"))
    return s.select("column_name", "distance", (F.col("distance") >= rules.distance_threshold).alias("drifted"))


def column_results(counts: DataFrame, cols: DriftColumns, rules: DriftRules = DriftRules()) -> DataFrame:
    """Per compared or untested column: the selected test, its statistic, p-value and verdict.

    The tests are chosen first, from one row per column, and each then reads only the
    counts of its own columns. The count table is written once (checkpoint), as several
    tests read it; the cumulative table is shared by KS and Wasserstein.
    """
    counts = reliable_checkpoint(counts)
    stats = reliable_checkpoint(column_stats(counts, cols, rules))
    used = {r["test"] for r in stats.select("test").distinct().collect()}
    chosen = counts.join(F.broadcast(stats.select("column_name", "test")), "column_name")

    def of(*tests: str) -> DataFrame:
        return chosen.where(F.col("test").isin(*tests)).drop("test")

    cdf = _cdf_table(of(TEST_KS, TEST_WASSERSTEIN), cols.numeric) if used & {TEST_KS, TEST_WASSERSTEIN} else None
    none = F.lit(None).cast("double")
    tests = {
        TEST_KS: lambda c: ks_test(c, cols, rules, cdf).select("column_name", "statistic", "p_value", "drifted"),
        TEST_CHI2: lambda c: chi_square(c, cols, rules).select("column_name", "statistic", "p_value", "drifted"),
        TEST_Z: lambda c: z_test(c, cols, rules).select("column_name", F.col("z").alias("statistic"), "p_value", "drifted"),
        TEST_WASSERSTEIN: lambda c: wasserstein(c, cols, rules, cdf).select(
            "column_name", F.col("normalized").alias("statistic"), none.alias("p_value"), "drifted"),
        TEST_JS: lambda c: jensen_shannon(c, cols, rules).select(
            "column_name", F.col("distance").alias("statistic"), none.alias("p_value"), "drifted"),
    }
    found = counts.sparkSession.createDataFrame(
        [], "column_name string, statistic double, p_value double, drifted boolean, test string")
    for name in sorted(used & tests.keys()):
        found = found.unionByName(tests[name](of(name)).withColumn("test", F.lit(name)))
    out = stats.join(found, ["column_name", "test"], "left")
    out = out.select("column_name", "n", "m", "u", "test", "statistic", "p_value", "drifted")
    if cols.untested:
        spark = counts.sparkSession
        extra = spark.createDataFrame([(c,) for c in cols.untested], "column_name string").select(
            "column_name", *[F.lit(None).cast(t).alias(n) for n, t in
                             (("n", "bigint"), ("m", "bigint"), ("u", "bigint"), ("test", "string"),
                              ("statistic", "double"), ("p_value", "double"), ("drifted", "boolean"))])
        out = out.unionByName(extra)
    return out


def dataset_verdict(results: DataFrame, rules: DriftRules = DriftRules(),
                    group_cols: list[str] | None = None) -> DataFrame:
    """Tested and drifted column counts, share and dataset verdict (optionally per group)."""
    group_cols = group_cols or []
    tested = results.where(F.col("test").isNotNull())
    agg = [F.count(F.lit(1)).cast("int").alias("tested_columns"),
           F.count_if(F.col("drifted")).cast("int").alias("drifted_columns"),
           F.sort_array(F.collect_list(F.when(F.col("drifted"), F.col("column_name")))).alias("drifted_names")]
    s = tested.groupBy(*group_cols).agg(*agg)
    share = F.col("drifted_columns") / F.col("tested_columns")
    return s.select(*group_cols, "tested_columns", "drifted_columns", share.alias("share"),
                    (share >= rules.dataset_share).alias("dataset_drift"), "drifted_names")
