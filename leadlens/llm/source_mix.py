"""Mixing of sources to target weights by Poisson replication.

Every document is repeated a random number of times whose mean is the rate at
which its source must repeat to reach its weight. The number is read from the
inverted Poisson distribution at a point that a hash of the document gives, so it
does not depend on where or how often a task runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.tables import read_table

#: Without given weights, a source weighs its number of documents to this power.
FLATTENING = 0.7
#: Larger means are drawn as sums of parts of this mean at most, with so many terms of each distribution.
PART_MEAN, TERMS = 8, 60
#: Sources up to this number are sent to every executor (a few hundred bytes each).
BROADCAST_SOURCES = 10_000
SALTS = 64


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, epochs: float, source_col: str) -> DataFrame:
    """Mean repetitions of each source's documents: source, rate."""
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow("n", F.lit(FLATTENING)))
    else:
        given = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double")
        weighted = counts.join(given, "source")
    rows, weight = weighted.agg(F.sum("n"), F.sum("weight")).first()
    return weighted.select("source", (F.col("weight") * F.lit(epochs * (rows or 0) / (weight or 1)) / F.col("n")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    epochs: float = 1.0,
    seed: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Repeat documents so that sources reach their weights, and shuffle them all.

    Returns the columns of docs and `copy` (from 1; it replaces a column of that
    name), in the order of training. weights are shares of documents, of any sum;
    sources without one are left out, and without weights large sources are
    flattened. The result has about `epochs` times the weighted sources' rows. A
    null source is a source of its own if weights is None. Rows of equal id and
    text are repeated equally often.
    """
    rates = repetition_rates(docs, weights, epochs, source_col).selectExpr(
        "source AS _source", f"CAST(GREATEST(1, CEIL(rate / {PART_MEAN})) AS INT) AS _parts", "rate"
    )
    first = "named_struct('p', exp(-rate / _parts), 'below', array(exp(-rate / _parts)))"
    term = "s.p * rate / _parts / k"
    chances = rates.selectExpr(
        "_source",
        "_parts",
        f"aggregate(sequence(1, {TERMS}), {first}, (s, k) -> named_struct('p', {term}, 'below', "
        f"concat(s.below, array(element_at(s.below, -1) + {term})))).below AS _below",
    )
    drawn = docs.withColumn("_own", F.xxhash64(id_col, text_col, F.lit(seed)))
    same_source = F.col(source_col).eqNullSafe(F.col("_source"))
    if rates.count() <= BROADCAST_SOURCES:
        drawn = drawn.join(F.broadcast(chances), same_source)
    else:
        salted = chances.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        drawn = drawn.withColumn("_row_salt", F.pmod("_own", F.lit(SALTS)))
        drawn = drawn.join(salted, same_source & (F.col("_row_salt") == F.col("_salt")))
    point = "shiftrightunsigned(xxhash64(_own, i), 11) / 9007199254740992D"
    copies = f"aggregate(sequence(1, _parts), 0, (n, i) -> n + size(filter(_below, b -> b <= {point})))"
    repeated = drawn.withColumn("_copies", F.expr(copies)).where("_copies > 0")
    repeated = repeated.withColumn("copy", F.explode(F.expr("sequence(1, _copies)")))
    columns = [c for c in docs.columns if c != "copy"]
    return repeated.orderBy(F.xxhash64("_own", "copy"), "copy").select(*(f"`{c}`" for c in columns), "copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One epoch of all documents with the largest sources flattened."""
    return mix_sources(read_table(spark, data_dir, "documents"))
