"""Removal of long passages that occur more than once in a corpus, byte for byte.

A text has one window for each place where `least` bytes start. The windows are
dealt out by an anchor, the string inside them with the least hash: equal windows
have equal anchors, and neighbouring windows mostly share one, so a few stretches
of windows stand for a text. Only stretches whose anchor occurs elsewhere go on.
Equal stretches are copies as a whole and are counted as one. The different ones
of each anchor are indexed together by a run-compressed Burrows-Wheeler transform,
whose matching statistics show the repeated bytes. An anchor with very many
different stretches is divided into its single windows, which are counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.run_index import GROUPED, long_matches
from leadlens.llm.tables import stored
from leadlens.llm.text_arrays import TextBlock, mix, span_hashes, text_blocks
from leadlens.sources.tables import read_table

LEAST_BYTES = 400
ANCHOR_BYTES = 128
#: Windows of one stretch, stretches of one anchor that are indexed together, and bytes of one index.
LONGEST_STRETCH, MOST_STRETCHES, INDEX_BYTES = 256, 2000, 2 << 20
PLACE_BITS = np.uint64(24)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
STRETCH = "anchor long, contents long, first int, windows int, periodic boolean"


def powers(factor: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, factor, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` bytes from each position on, by differences of a running sum."""
    n = len(data)
    if n < size:
        return np.zeros(0, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum((data + np.uint64(1)) * powers(FACTOR, n), dtype=np.uint64)])
    return mix((sums[size:] - sums[:-size]) * powers(INVERSE, n - size + 1))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def stretches(block: TextBlock) -> dict[str, np.ndarray]:
    """Runs of windows that share their anchor: text, first window in the block, windows, anchor and contents.

    periodic: an anchor occurs twice in one window, so windows of the run may equal each other.
    """
    hashes = string_hashes(block.data, ANCHOR_BYTES)
    starts, ends = block.starts[:-1], block.starts[1:] - LEAST_BYTES + 1
    long = np.flatnonzero(ends > starts)
    if not len(long):
        return {k: np.zeros(0, dtype=np.int64) for k in ("text", "first", "windows", "anchor", "contents", "periodic")}
    width = LEAST_BYTES - ANCHOR_BYTES + 1
    place, low = np.arange(len(hashes), dtype=np.uint64), (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    left = (sliding_least((hashes | low) ^ low | (place & low), width) & low).astype(np.int64)
    right = (low - (sliding_least((hashes | low) ^ low | (low - (place & low)), width) & low)).astype(np.int64)
    if len(hashes) > low:  # places count anew after 2**PLACE_BITS bytes, also within a window
        window = np.arange(len(left))
        left, right = (window + ((found - window) & np.int64(low)) for found in (left, right))
    anchor = hashes[np.minimum(left, len(hashes) - 1)]
    edges = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
    edges = np.unique(np.concatenate([edges, starts[long], ends[long]]))
    first, last = edges, np.append(edges[1:], len(anchor))
    text = np.searchsorted(block.starts, first, side="right") - 1
    inside = (text < len(block)) & (first < ends[np.minimum(text, len(block) - 1)])
    first, last, text = first[inside], last[inside], text[inside]
    parts = -(-(last - first) // LONGEST_STRETCH)
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, last, text = np.repeat(first, parts) + step * LONGEST_STRETCH, np.repeat(last, parts), np.repeat(text, parts)
    last = np.minimum(last, first + LONGEST_STRETCH)
    twice = np.append(0, np.cumsum(left != right))
    return {
        "text": text,
        "first": first,
        "windows": last - first,
        "anchor": anchor[first].view(np.int64),
        "contents": span_hashes(block.data, first, last + LEAST_BYTES - 1).view(np.int64),
        "periodic": twice[last] > twice[first],
    }


def cut(texts: DataFrame) -> DataFrame:
    """The stretches of every text (columns id, version, text)."""

    def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                found = stretches(block)
                rows = pa.array(found["text"] + block.first_row)
                first = found["first"] - block.starts[found["text"]]
                columns = [batch.column(0).take(rows), batch.column(1).take(rows)]
                columns += [pa.array(found["anchor"]), pa.array(found["contents"]), pa.array(first, pa.int32())]
                columns += [pa.array(found["windows"], pa.int32()), pa.array(found["periodic"].astype(bool))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    id_type = texts.schema["id"].dataType.simpleString()
    names = ["id", "version", "anchor", "contents", "first", "windows", "periodic"]
    return texts.mapInArrow(cut_batches, f"id {id_type}, version long, {STRETCH}")


def segments(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted stretches, each with its anchor."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = memoryview(batch.column(2)[row].as_buffer())
                places = pa.RecordBatch.from_struct_array(batch.column(3)[row].values)
                ends = zip(places["first"].to_pylist(), places["windows"].to_pylist(), strict=True)
                found = [bytes(text[a : a + n + LEAST_BYTES - 1]) for a, n in ends]
                same = [pa.array([batch.column(k)[row].as_py()] * len(found), batch.column(k).type) for k in (0, 1)]
                columns = [*same, places["anchor"], places["first"], places["crowded"], pa.array(found, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    id_type = texts.schema["id"].dataType.simpleString()
    names = ["id", "version", "anchor", "first", "crowded", "segment"]
    row = F.struct("id", "version").alias("row")  # structs are also equal where both ids are null
    places = wanted.groupBy(row).agg(F.collect_list(F.struct("anchor", "first", "windows", "crowded")).alias("places"))
    held = texts.select(row, "text").join(places, "row").select("row.id", "row.version", "text", "places")
    return held.mapInArrow(read, f"id {id_type}, version long, anchor long, first int, crowded boolean, segment binary")


def indexed_repeats(held: DataFrame) -> DataFrame:
    """Repeated spans of segments, which are indexed with all others of their anchor: id, version, first, last."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchors = batch.column(2).to_numpy()
            lengths = pa.compute.binary_length(batch.column(4)).to_numpy()
            edges = np.append(np.flatnonzero(np.diff(anchors)) + 1, batch.num_rows)
            at = 0
            for edge in edges:
                if waiting and size >= INDEX_BYTES and (at > 0 or waiting[-1].column(2)[-1].as_py() != anchors[0]):
                    yield find(waiting)
                    waiting, size = [], 0
                waiting.append(batch.slice(at, edge - at))
                size, at = size + int(lengths[at:edge].sum()), edge
        if waiting:
            yield find(waiting)

    def find(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        ends = [bytes(s.as_buffer()) + b"\xff" for s in table["segment"].chunk(0)]
        starts = np.concatenate([[0], np.cumsum([len(s) for s in ends])])
        data = np.frombuffer(b"".join(ends), dtype=np.uint8)
        marked = long_matches(data, starts, LEAST_BYTES, string_hashes(data, GROUPED))
        marked[starts[1:] - 1] = False
        turns = np.flatnonzero(np.diff(marked, prepend=False, append=False))
        opens, closes = turns[::2], turns[1::2]
        row = np.searchsorted(starts, opens, side="right") - 1
        offset = table["first"].to_numpy()[row] - starts[row]
        columns = [table["id"].take(row).combine_chunks(), table["version"].take(row).combine_chunks()]
        columns += [pa.array(opens + offset, pa.int64()), pa.array(closes + offset, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["id", "version", "first", "last"])

    id_type = held.schema["id"].dataType.simpleString()
    together = held.select("id", "version", "anchor", "first", "segment").repartition("anchor").sortWithinPartitions("anchor")
    return together.mapInArrow(search, f"id {id_type}, version long, first long, last long")


def counted_repeats(held: DataFrame) -> DataFrame:
    """Repeated spans of segments by counting all their windows: id, version, first, last."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(4)):
                count = np.diff(block.starts) - LEAST_BYTES + 1
                row = np.repeat(np.arange(len(block)), count)
                step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                hashes = string_hashes(block.data, LEAST_BYTES)[block.starts[row] + step].view(np.int64)
                rows = pa.array(row + block.first_row)
                columns = [batch.column(k).take(rows) for k in range(3)]
                first = batch.column(3).to_numpy()[row + block.first_row] + step
                columns += [pa.array(first, pa.int64()), pa.array(hashes)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "version", "anchor", "first", "window"])

    id_type = held.schema["id"].dataType.simpleString()
    single = held.select("id", "version", "anchor", "segment", "first").select("id", "version", "anchor", "first", "segment")
    single = single.mapInArrow(windows, f"id {id_type}, version long, anchor long, first long, window long")
    often = single.groupBy("anchor", "window").count().where("count > 1")
    found = single.join(often, ["anchor", "window"], "left_semi")
    return found.selectExpr("id", "version", "first", f"first + {LEAST_BYTES} AS last")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """All spans that strings of LEAST_BYTES bytes with another occurrence cover; spans may overlap."""
    pieces = stored(cut(texts), "stretches")
    shared = pieces.groupBy("anchor").agg(F.count("*").alias("n"), F.max("periodic").alias("periodic"))
    repeated = shared.where("n > 1 OR periodic").select("anchor")
    alive = stored(pieces.join(repeated, "anchor", "left_semi"), "shared-stretches")
    kinds = stored(
        alive.groupBy("anchor", "contents").agg(
            F.count("*").alias("copies"), F.min(F.struct("id", "version", "first", "windows", "periodic")).alias("one")
        ),
        "different-stretches",
    )
    copied = kinds.where("copies > 1").select("anchor", "contents")
    whole = alive.join(copied, ["anchor", "contents"], "left_semi").selectExpr(
        "id", "version", "CAST(first AS LONG) AS first", f"CAST(first + windows + {LEAST_BYTES - 1} AS LONG) AS last"
    )
    unclear = kinds.groupBy("anchor").agg(
        F.count("*").alias("kinds"), F.min("copies").alias("copies"), F.max("one.periodic").alias("periodic")
    )
    unclear = unclear.where("copies = 1 AND (kinds > 1 OR periodic)").selectExpr("anchor", f"kinds > {MOST_STRETCHES} AS crowded")
    wanted = kinds.join(unclear, "anchor").select("one.*", "anchor", "crowded")
    held = stored(segments(texts, wanted), "segments")
    found = indexed_repeats(held.where("NOT crowded")).union(counted_repeats(held.where("crowded")))
    return whole.union(found)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take all bytes out of every text that a repeated string of LEAST_BYTES bytes covers.

    Returns id_col, n_bytes, n_removed, n_spans (removed runs), spans (their first
    byte and the one after their last) and kept (the other bytes). Every occurrence
    goes, in other texts, repeated rows or the same text. Null texts count as empty.
    One row comes back for each row of docs.
    """

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for row in range(batch.num_rows):
                text = np.frombuffer(batch.column(1)[row].as_buffer() or b"", dtype=np.uint8)
                found = batch.column(2)[row].values
                runs: list[list[int]] = []
                if found is not None and len(found):
                    first, last = (found.field(k).to_numpy() for k in range(2))
                    order = np.argsort(first)
                    first, reach = first[order], np.maximum.accumulate(last[order])
                    opens = np.flatnonzero(np.append(True, first[1:] > reach[:-1]))
                    runs = np.stack([first[opens], np.append(reach[opens[1:] - 1], reach[-1])], axis=1).tolist()
                edges = [0, *(e for run in runs for e in run), len(text)]
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(len(text) - len(kept[-1]))
                spans.append(runs)
            columns = [batch.column(0), pa.array(removed, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, pa.binary())], names=names)

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text")).select("id", "version", "text")
    spans = repeated_spans(texts).groupBy("id", "version").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    spans = spans.selectExpr("id AS _id", "version AS _version", "spans")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    names = ["id", "n_removed", "spans", "kept"]
    id_type = texts.schema["id"].dataType.simpleString()
    found = texts.join(spans, same, "left").select("id", "text", "spans")
    found = found.mapInArrow(take_out, f"id {id_type}, n_removed long, spans array<array<long>>, kept binary")
    return found.select(
        F.col("id").alias(id_col),
        (F.length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        "spans",
        "kept",
    )


def document_remainders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages, as counts and a digest."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
