"""Documents drawn by how much they resemble a target corpus.

Runs of one to three words are hashed into buckets. A bucket gains weight by its
share in the target against its share in the documents, a document weighs the sum
over its runs, and Gumbel noise on top of the weights turns the highest scores into a
sample without replacement.

The checksums that choose the buckets are taken over all distinct runs of a block at
once: runs of equal length form a matrix of bytes, which is passed column by column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import stored
from leadlens.llm.text_arrays import LOWER_ASCII, TextBlock, span_hashes, text_blocks, word_bounds
from leadlens.operators.scan import running_sums
from leadlens.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
#: Words whose runs are hashed at once; longer texts are taken in parts.
WORDS_AT_ONCE = 1 << 19
#: Longer runs are rare, and hashed one by one.
LONGEST_COLUMN = 96

#: All ASCII characters but digits and letters part words.
BETWEEN_WORDS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


def crc_table() -> np.ndarray:
    """The CRC-32 remainders of all bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = crc_table()


def crc32_of_spans(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The CRC-32 of each data[first:last], side by side for spans of equal length."""
    out = np.zeros(len(first), dtype=np.uint32)
    length = last - first
    order = np.argsort(length, kind="stable")
    sizes, heads = np.unique(length[order], return_index=True)
    for size, group in zip(sizes, np.split(order, heads[1:]), strict=True) if len(sizes) else ():
        if size > LONGEST_COLUMN:
            out[group] = [zlib.crc32(data[first[i] : last[i]]) for i in group]
            continue
        columns = data[np.arange(size)[:, None] + first[group]]
        crc = np.full(len(group), 0xFFFFFFFF, dtype=np.uint32)
        for column in columns:
            crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ crc >> 8
        out[group] = ~crc
    return out


def run_buckets(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The text and bucket of every run of words in a block, some runs at a time."""
    first, last, text_words = word_bounds(block, BETWEEN_WORDS)
    text = np.repeat(np.arange(len(block)), np.diff(text_words))
    for at in range(0, len(first), WORDS_AT_ONCE):
        upto = min(at + WORDS_AT_ONCE, len(first))
        some = slice(at, min(upto + LONGEST_RUN - 1, len(first)))
        data = block.data[first[at] : last[some][-1]]
        starts, ends = first[some] - first[at], last[some] - first[at]
        # One space stands between words, whatever the text has there.
        kept = ~BETWEEN_WORDS[data]
        words = np.where(kept, LOWER_ASCII[data], np.uint8(0x20))
        _, word = np.unique(span_hashes(words, starts, ends), return_inverse=True)
        kept[ends[:-1]] = True
        starts_kept = np.cumsum(kept)[starts] - 1
        words, ends_kept = words[kept], starts_kept + ends - starts
        runs, left = np.zeros(upto - at, dtype=np.int64), text_words[text[at:upto] + 1] - np.arange(at, upto)
        here = np.arange(upto - at)
        for more in range(LONGEST_RUN):
            here = here[left[here] > more]
            # A run is the run before it and one more word: one number for each pair, then for each distinct run.
            pairs = runs[here] * len(starts) + word[here + more]
            _, one, which = np.unique(pairs, return_index=True, return_inverse=True)
            runs[here] = which
            crc = crc32_of_spans(words, starts_kept[here[one]], ends_kept[here[one] + more])
            yield text[at + here], (crc % np.uint32(BUCKETS)).astype(np.int64)[which]


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket; each task sends at most one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                for _, bucket in run_buckets(block):
                    total += np.bincount(bucket, minlength=BUCKETS)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, dtype=np.int64)
    for row in texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a run in each bucket adds to a weight: its smoothed log ratio of shares, in whole thousandths."""
    whole_source, whole_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = [(t + 1) * whole_source / ((s + 1) * whole_target) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios])


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_words, n_features and weight of every document."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                n_words = np.diff(word_bounds(block, BETWEEN_WORDS)[2])
                n_features, weight = np.zeros(len(block), dtype=np.int64), np.zeros(len(block), dtype=np.int64)
                for text, bucket in run_buckets(block):
                    n_features += np.bincount(text, minlength=len(block))
                    weight += np.bincount(text, gains[bucket], minlength=len(block)).astype(np.int64)
                columns = [batch.column(0).slice(block.first_row, len(block)), *map(pa.array, (n_words, n_features, weight))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(add_up, f"id {id_type}, n_words long, n_features long, weight long")


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Draw `percent` of the documents with `least_words` words, those most like the texts of `target` likelier.

    Every row of docs comes back: id_col, n_features, weight, score and rank, which is
    null for what isn't drawn and else counts the drawn rows from the highest score
    down, ties by smaller id. Null and empty texts weigh 0 and aren't drawn. The noise
    depends on id and seed alone, so a draw can be repeated; rows of one id share it,
    and a missing id counts as an empty one and ranks before others on a tie.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(weigh(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + noise), "weights")
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    place = F.struct((-F.col("score")).alias("below"), "id")
    ranked = running_sums(scored.where(eligible).withColumns({"place": place, "one": F.lit(1)}), [], "place", ["one"])
    ranked = ranked.withColumn("rank", F.when(F.col("one_cum") <= drawn, F.col("one_cum")))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).union(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")).select(*columns))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw of those most like the benchmark's texts."""
    return draw_like_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
