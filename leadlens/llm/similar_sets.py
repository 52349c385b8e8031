"""Near-duplicate documents by a chosen-path join of their shingle sets.

A document is the set of its five-word shingles. Trees branch the documents by
minwise shingles: at each node a hash chooses which minwise coordinates to branch
on, 4/3 of them on average, so sets of similarity 3/4 stay together in one branch on
average at any depth while others part quickly. Independent trees repeat this until
few similar pairs are missed. Every link is confirmed on full sets.

Documents that meet in a small node are all compared. Those of a large node are
compared with its hub, the one that meets most others in all trees. This joins nearly
all of a large group; what is left outside the hub's group is compared with the whole
group, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.components import connected_components
from leadlens.llm.tables import stored
from leadlens.llm.text_arrays import LOWER_ASCII, TextBlock, mix, span_hashes, text_blocks, word_bounds
from leadlens.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_SHARE = (3, 4)
COORDINATES, TREES, DEPTH = 64, 16, 4
SMALL_NODE = 16
#: Shingles in either side of a block of comparisons; a longer document is a side of its own.
BLOCK_SHINGLES = 1 << 18
PAIRS_AT_ONCE = 256


def shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a block, and each text's first one.

    A text with fewer than five words has one shingle of all its words, a text
    without words has none.
    """
    data = LOWER_ASCII[block.data]
    first, last, text_words = word_bounds(block)
    words = np.append(span_hashes(data, first, last), np.zeros(SHINGLE_WORDS, dtype=np.uint64))
    n_words = np.diff(text_words)
    count = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(count)])
    place = np.arange(starts[-1]) + np.repeat(text_words[:-1] - starts[:-1], count)
    size = np.repeat(np.minimum(n_words, SHINGLE_WORDS), count)
    hashes = size.astype(np.uint64)
    for k in range(SHINGLE_WORDS):
        hashes = np.where(k < size, mix(hashes * np.uint64(3) + words[place + k]), hashes)
    return hashes, starts


def distinct_per_text(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set in rising order, and where it starts."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    order = np.argsort(hashes)
    order = order[np.argsort(text[order], kind="stable")]
    hashes, text = hashes[order], text[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(hashes)]
    return hashes[new], np.searchsorted(text[new], np.arange(len(starts)))


def tree_nodes(minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that each row of minwise values reaches after DEPTH levels of all trees: row and node."""
    row = np.repeat(np.arange(len(minima)), TREES)
    node = np.tile(mix(np.arange(1, TREES + 1, dtype=np.uint64)), len(minima))
    for level in range(DEPTH):
        chosen = mix(node + np.uint64(level))
        second = np.flatnonzero((chosen >> np.uint64(40)) % np.uint64(3) == 0)
        where = (chosen % np.uint64(COORDINATES)).astype(np.int64)
        other = (where[second] + 1 + ((chosen[second] >> np.uint64(20)) % np.uint64(COORDINATES - 1)).astype(np.int64)) % COORDINATES
        row, node = np.concatenate([row, row[second]]), np.concatenate([node, node[second]])
        where = np.concatenate([where, other])
        node = mix(node ^ mix(minima[row, where] + (where.astype(np.uint64) << np.uint64(16))))
    return row, node


def summarize(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, n_shingles, contents (equal for equal sets only) and tree nodes of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sets, starts = distinct_per_text(*shingles(block))
                size = np.diff(starts)
                filled = np.flatnonzero(size)
                contents, nodes = np.zeros((len(block), 2), dtype=np.uint64), np.zeros(0, dtype=np.uint64)
                node_starts = np.zeros(len(block) + 1, dtype=np.int32)
                if len(filled):
                    heads = starts[:-1][filled]
                    contents[filled, 0] = np.add.reduceat(mix(sets), heads)
                    contents[filled, 1] = np.add.reduceat(mix(sets ^ seeds[0]), heads)
                    minima = np.stack([np.minimum.reduceat(mix_once(sets, s), heads) for s in seeds], axis=1)
                    row, node = tree_nodes(minima & np.uint64(0xFFFF))
                    order = np.argsort(row, kind="stable")
                    nodes = node[order]
                    node_starts = np.searchsorted(filled[row[order]], np.arange(len(block) + 1)).astype(np.int32)
                columns = [
                    batch.column(0).slice(block.first_row, len(block)),
                    pa.array(size, pa.int64()),
                    pa.array([c.tobytes() for c in contents], pa.binary()),
                    pa.ListArray.from_arrays(node_starts, nodes.view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["id", "n_shingles", "contents", "nodes"]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(describe, f"id {id_type}, n_shingles long, contents binary, nodes array<long>")


def mix_once(values: np.ndarray, seed: np.uint64) -> np.ndarray:
    """A cheap order of already mixed values, another for each odd seed."""
    product = values * seed
    return product ^ (product >> np.uint64(32))


def shared_nodes(classes: DataFrame) -> DataFrame:
    """class and node of all classes that meet others in a node, with the node's size n and its hub.

    The hub is the class that shares most nodes with others. Sizes and hubs are stored
    before they are joined, so that the members of a very large node can be split.
    """
    nodes = classes.select("class", F.explode("nodes").alias("node")).distinct()
    sizes = stored(nodes.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "node-sizes")
    members = stored(nodes.join(sizes, "node"), "node-members")
    met = stored(members.groupBy("class").agg(F.sum("n").alias("met")), "classes-met")
    hubs = members.join(met, "class").groupBy("node").agg(F.max(F.struct("met", "class")).alias("most"))
    return members.join(stored(hubs.selectExpr("node", "most.class AS hub"), "hubs"), "node")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs a, b of classes, b the smaller one: all of each small node, and each class of any node with the hub."""
    to_hub = members.where("class <> hub").selectExpr("greatest(class, hub) AS a", "least(class, hub) AS b")
    small = members.where(f"n BETWEEN 3 AND {SMALL_NODE}").groupBy("node").agg(
        F.sort_array(F.collect_list("class")).alias("all")
    )
    pairs = small.selectExpr("posexplode(all) AS (i, b)", "all").selectExpr("explode(slice(all, i + 2, size(all))) AS a", "b")
    return to_hub.union(pairs).distinct()


def with_component(rows: DataFrame, groups: DataFrame, of: str = "class", name: str = "component") -> DataFrame:
    """Add the component of the classes in a column; one without links is its own."""
    found = rows.join(groups.select(F.col("id").alias(of), F.col("component").alias(name)), of, "left")
    return found.withColumn(name, F.coalesce(name, of))


def links_to_groups(members: DataFrame, classes: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links a, b of classes that meet a hub in a large node but lie outside its group.

    They are compared with all classes of the group and with each other, a block of
    them with a block of the rest at a time. A class gets one link to each component.
    """
    id_type = classes.schema["class"].dataType.simpleString()
    met = members.where(f"n > {SMALL_NODE} AND class <> hub").select("class", "hub").distinct()
    met = with_component(with_component(met, groups), groups, "hub", "family").where("component <> family")
    sizes = classes.select("class", "n_shingles")
    outside = stored(met.select("family", "class", "component").distinct().join(sizes, "class"), "outside-groups")
    inside = with_component(sizes, groups).withColumn("family", F.col("component"))
    whole = outside.unionByName(inside.join(outside.select("family").distinct(), "family", "left_semi"))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias(name))

    cut = stored(blocks(outside, "n_a").join(blocks(whole, "n_b"), "family"), "blocks")

    def side(rows: DataFrame, asks: bool, own: str, other: str) -> DataFrame:
        rows = rows.join(cut, "family").withColumn(own, F.pmod(F.xxhash64("class"), f"n_{own}"))
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"n_{other}") - 1)))
        return rows.select("class", "family", "component", "a", "b", F.lit(asks).alias("asks"))

    cells = side(outside, True, "a", "b").union(side(whole, False, "b", "a")).join(texts.withColumnRenamed("id", "class"), "class")
    return cells.groupBy("family", "a", "b").applyInArrow(links_in_block, f"a {id_type}, b {id_type}")


def links_in_block(cell: pa.Table) -> pa.Table:
    """For each asking class of a block, one similar enough class of each other component: a, b."""
    part, whole = LEAST_SHARE
    sets = [distinct_per_text(*shingles(block)) for chunk in cell["text"].chunks for block in text_blocks(chunk)]
    size = np.concatenate([np.diff(starts) for _, starts in sets])
    values, starts = np.concatenate([hashes for hashes, _ in sets]), np.concatenate([[0], np.cumsum(size)])
    asks = cell["asks"].to_numpy()
    component = cell["component"].combine_chunks().dictionary_encode().indices.to_numpy()
    owner = np.repeat(np.arange(len(size)), size)
    held = np.flatnonzero(~asks[owner])
    held = held[np.argsort(values[held], kind="stable")]
    held_values, owner = values[held], owner[held]
    a, b = [], []
    for row in np.flatnonzero(asks):
        wanted = values[starts[row] : starts[row + 1]]
        first, last = np.searchsorted(held_values, wanted), np.searchsorted(held_values, wanted, side="right")
        count = last - first
        places = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        shared = np.bincount(owner[places], minlength=len(size))
        similar = (whole * shared >= part * (size[row] + size - shared)) & ~asks & (component != component[row])
        found = np.flatnonzero(similar)
        found = found[np.unique(component[found], return_index=True)[1]]
        a.append(np.full(len(found), row))
        b.append(found)
    ids = cell["class"]
    a, b = (ids.take(pa.array(np.concatenate([*rows, np.zeros(0, dtype=np.int64)]))) for rows in (a, b))
    return pa.table({"a": a, "b": b})


def confirmed_links(pairs: DataFrame) -> DataFrame:
    """The pairs a, b whose texts a_text and b_text have similar enough sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, whole = LEAST_SHARE
        for batch in batches:
            for at in range(0, batch.num_rows, PAIRS_AT_ONCE):
                some = batch.slice(at, PAIRS_AT_ONCE)
                sets = [
                    distinct_per_text(*shingles(block)) for column in (2, 3) for block in text_blocks(some.column(column))
                ]
                size = np.concatenate([np.diff(starts) for _, starts in sets])
                pair = np.repeat(np.tile(np.arange(some.num_rows), 2), size)
                values = np.concatenate([hashes for hashes, _ in sets])
                order = np.lexsort((values, pair))
                values, pair = values[order], pair[order]
                twice = (values[1:] == values[:-1]) & (pair[1:] == pair[:-1])
                shared = np.bincount(pair[1:][twice], minlength=some.num_rows)
                union = size.reshape(2, -1).sum(axis=0) - shared
                yield some.select(["a", "b"]).filter(pa.array(whole * shared >= part * union))

    id_type = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "a_text", "b_text").mapInArrow(compare, f"a {id_type}, b {id_type}")


def links_among(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The candidate pairs a, b whose texts (id, text) are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = texts.join(wanted, "id", "left_semi")
    both = pairs.join(texts.selectExpr("id AS a", "text AS a_text"), "a").join(texts.selectExpr("id AS b", "text AS b_text"), "b")
    return confirmed_links(both)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near-duplicates of every whole text: id_col, n_shingles, component_id and kept.

    component_id is the smallest id that the document reaches over links, itself
    included, and kept says that it is the document's own. Null and empty texts, and
    texts of white space alone, have no shingles and no links; rows with a null id
    are grouped, but never name a group. One row comes back for each row of docs.
    """
    summary = stored(summarize(docs, id_col, text_col), "shingle-sets")
    filled = summary.where("n_shingles > 0 AND id IS NOT NULL")
    one = filled.groupBy("contents").agg(F.min(F.struct("id", "n_shingles", "nodes")).alias("one"))
    classes = stored(one.selectExpr("contents", "one.id AS class", "one.n_shingles", "one.nodes"), "classes")
    members = stored(shared_nodes(classes), "shared-nodes")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    groups = connected_components(links_among(stored(candidate_pairs(members), "pairs"), texts))
    more = stored(links_to_groups(members, classes, groups, texts), "links")
    if not more.isEmpty():
        groups = connected_components(groups.toDF("a", "b").union(more))
    named = classes.join(groups, F.col("class") == F.col("id"), "left").select(
        "contents", F.coalesce("component", "class").alias("component")
    )
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return (
        summary.drop("nodes")
        .join(named, "contents", "left")
        .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs with the smallest id of each group of near-duplicates; of repeated rows one stays."""
    others = near_duplicates(docs, id_col, text_col).where("NOT kept").select(id_col).distinct()
    return docs.join(others, id_col, "left_anti").select(docs.columns).dropDuplicates([id_col, text_col])
