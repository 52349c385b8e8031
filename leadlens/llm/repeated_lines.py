"""Lines that several documents share, kept in one document and taken out of the others.

Every line long enough is normalised and hashed. The documents of each hash are
counted, and hashes found in enough documents send the places of their lines back to
all documents but the one with the smallest id, which are put together again without them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import stored
from leadlens.llm.text_arrays import IS_SPACE, LOWER_ASCII, TextBlock, count_per_text, span_hashes, text_blocks
from leadlens.sources.tables import read_table

LINE_FEED = 0x0A
WHITE_SPACE = bytes(np.flatnonzero(IS_SPACE).astype(np.uint8))
#: White space at the ends of lines is passed byte by byte over all lines so far, and line by line behind.
SIDE_BY_SIDE = 32


def line_bounds(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line of a block, line feeds left out, and each text's first line number."""
    feeds = np.flatnonzero(block.data == LINE_FEED)
    first = np.sort(np.concatenate([block.starts[:-1], feeds + 1]), kind="stable")
    last = np.sort(np.concatenate([feeds, block.starts[1:]]), kind="stable")
    return first, last, np.concatenate([[0], np.cumsum(count_per_text(feeds, block.starts) + 1)])


def strip(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans without white space at their ends."""
    first, last = first.copy(), last.copy()
    for edge, step, offset in ((first, 1, 0), (last, -1, -1)):
        rest = np.flatnonzero(first < last)
        for _ in range(SIDE_BY_SIDE):
            rest = rest[IS_SPACE[data[edge[rest] + offset]]]
            edge[rest] += step
            rest = rest[first[rest] < last[rest]]
        for line in rest:
            text = data[first[line] : last[line]].tobytes()
            left = text.lstrip(WHITE_SPACE) if step > 0 else text.rstrip(WHITE_SPACE)
            edge[line] += step * (len(text) - len(left))
    return first, last


def at_least(data: np.ndarray, first: np.ndarray, last: np.ndarray, code_points: int) -> np.ndarray:
    """Which spans of UTF-8 bytes hold so many code points; a code point has one to four bytes."""
    long = last - first >= 4 * code_points
    unsure = np.flatnonzero(~long & (last - first >= max(code_points, 1)))
    if len(unsure):
        opens = np.append(data & 0xC0 != 0x80, False)
        edges = np.stack([first[unsure], last[unsure]], axis=1).ravel()
        long[unsure] = np.add.reduceat(opens, edges, dtype=np.int64)[::2] >= code_points
    return long


def hashed_lines(texts: DataFrame, least_length: int) -> DataFrame:
    """id, version, place and 128-bit hash (high, low) of each line of at least `least_length` code points."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                first, last, text_lines = line_bounds(block)
                text = np.repeat(np.arange(len(block)), np.diff(text_lines))
                place = np.arange(len(first)) - text_lines[text]
                first, last = strip(block.data, first, last)
                wanted = np.flatnonzero(at_least(block.data, first, last, least_length))
                lower = LOWER_ASCII[block.data]
                hashes = [span_hashes(data, first[wanted], last[wanted]).view(np.int64) for data in (lower, lower ^ 0xFF)]
                row = pa.array(block.first_row + text[wanted])
                columns = [batch.column(0).take(row), batch.column(1).take(row), pa.array(place[wanted], pa.int32())]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, hashes)], names=names)

    names = ["id", "version", "place", "high", "low"]
    id_type = texts.schema["id"].dataType.simpleString()
    lines = texts.select("id", "version", "text")
    return lines.mapInArrow(explode, f"id {id_type}, version long, place int, high long, low long")


def without_lines(texts: DataFrame) -> DataFrame:
    """id, text, n_lines and n_dropped of `texts` (id, text, dropped) without the lines at the places `dropped`."""

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dropped = batch.column(2)
            texts, n_lines, n_dropped = [], [], []
            for row, text in enumerate(batch.column(1)):
                text, places = text.as_py() or "", dropped[row].as_py() or []
                n_lines.append(text.count("\n") + 1)
                n_dropped.append(len(places))
                if places:
                    gone = set(places)
                    text = "\n".join(line for place, line in enumerate(text.split("\n")) if place not in gone)
                texts.append(text)
            columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "text", "n_lines", "n_dropped"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text", "dropped").mapInArrow(rebuild, f"id {id_type}, text string, n_lines long, n_dropped long")


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_documents: int = 2, least_length: int = 10
) -> DataFrame:
    """Every document without lines that others hold: id_col, text, n_lines (before) and n_dropped.

    Lines are the same if they are equal without white space at their ends and with
    A-Z lower-cased. Those of at least `least_length` code points that
    `least_documents` documents hold stay only in the one with the smallest id, as
    often as it holds them. A null text counts as empty, an empty one as one empty
    line. Rows of one id count as one document; those without an id do too, and it
    comes last.

    The table of repeated lines grows with the corpus, so it is joined by hash. It is
    stored before: adaptive execution can then split the partition of a line that very
    many documents hold.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    lines = stored(hashed_lines(texts, least_length), "lines")
    holders = lines.select("high", "low", "id").distinct().groupBy("high", "low")
    repeated = holders.agg(F.count("*").alias("holders"), F.min("id").alias("keeper")).where(F.col("holders") >= least_documents)
    repeated = stored(repeated, "repeated-lines")
    extra = lines.join(repeated, ["high", "low"]).where("NOT id <=> keeper")
    dropped = extra.groupBy("id", "version").agg(F.collect_set("place").alias("dropped"))
    dropped = dropped.withColumnsRenamed({"id": "of", "version": "of_version"})
    found = texts.join(dropped, F.expr("id <=> of AND version = of_version"), "left")
    return without_lines(found).withColumnRenamed("id", id_col)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, dropped lines and the hash of the rest of every document."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
