"""Language identification by prediction by partial matching.

For each language a tree of byte contexts of up to three bytes is counted on
labelled texts. The code length of a byte is read from its longest known
context; a byte that this context has never met pays the escape probability and
is coded by the next shorter one, down to a uniform choice among 256 bytes. With
the counts frozen, the length of a byte depends on four bytes only, so a text is
scored by table look-ups. The language that codes a text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.sampling import held_out, sample_per_label
from leadlens.llm.text_arrays import TextBlock, text_blocks
from leadlens.sources.tables import read_table

#: Labelled documents of each language that its context tree is counted on.
TRAINING_DOCS = 1500
CONTEXT = 3
UNKNOWN = "und"
HAS_LETTER = r"\p{L}"
#: Text that needs more bits is in none of the languages; random letters need almost 8.
MOST_BITS_PER_BYTE = 7.5


def byte_grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte with the three before it as two byte pairs; each text's range in them.

    Three line feeds stand before each text; between two ranges lie those of the next text.
    """
    place = CONTEXT * np.arange(1, len(block) + 1)
    stream = np.full(len(block.data) + CONTEXT * len(block), 0x0A, dtype=np.uint8)
    stream[np.arange(len(block.data)) + np.repeat(place, np.diff(block.starts))] = block.data
    pairs = stream[:-1].astype(np.uint16) << 8 | stream[1:]
    return pairs, block.starts[:-1] + place - CONTEXT, block.starts[1:] + place - CONTEXT


def text_grams(block: TextBlock) -> np.ndarray:
    """Each byte of the texts with the three before it, as one number."""
    pairs, first, last = byte_grams(block)
    inside = np.zeros(len(pairs) - 1, dtype=np.int8)
    np.add.at(inside, first[first < len(inside)], 1)
    np.add.at(inside, last[last < len(inside)], -1)
    at = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    return pairs[at].astype(np.int64) << 16 | pairs[at + 2]


def count_grams(labelled: DataFrame, label: str = "lang", text_col: str = "text") -> DataFrame:
    """How often each label's texts hold each four-byte string: label, gram, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0).unique():
                texts = batch.column(1).filter(pa.compute.equal(batch.column(0), value))
                for block in text_blocks(texts):
                    grams, n = np.unique(text_grams(block), return_counts=True)
                    columns = [pa.array([value.as_py()] * len(grams), pa.string()), grams.astype(np.int64), n]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["label", "gram", "n"])

    rows = labelled.select(F.col(label).cast("string"), F.col(text_col))
    return rows.mapInArrow(count, "label string, gram long, n long").groupBy("label", "gram").agg(F.sum("n").alias("n"))


class ContextTrees:
    """Frozen counts of all languages, and the code lengths they give."""

    def __init__(self, labels: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        self.languages, language = np.unique(labels.astype(str), return_inverse=True)
        width = len(self.languages)
        self.orders = []
        for order in range(CONTEXT + 1):
            codes, row = np.unique(grams & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            seen = np.zeros((len(codes), width))
            np.add.at(seen, (row, language), counts)
            contexts, row = np.unique(codes >> 8, return_inverse=True)
            total, distinct = np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
            np.add.at(total, row, seen)
            np.add.at(distinct, row, seen > 0)
            self.orders.append((codes, seen, contexts, total, distinct))
        self.codes = self.orders[-1][0]
        pairs = np.unique(np.concatenate([self.codes >> 16, self.codes & 0xFFFF]))
        self.pair = np.zeros(1 << 16, dtype=np.int32)
        self.pair[pairs] = np.arange(1, len(pairs) + 1)
        self.width = len(pairs) + 1
        self.row = np.zeros(self.width**2, dtype=np.int32)  # 0: the four bytes were never met together
        self.row[self.pair[self.codes >> 16] * self.width + self.pair[self.codes & 0xFFFF]] = np.arange(
            1, len(self.codes) + 1
        )
        bits = np.vstack([np.zeros((1, width)), self.code_lengths(self.codes)])
        self.bits = [np.ascontiguousarray(bits[:, k], dtype=np.float32) for k in range(width)]

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Bits that each language needs for the last byte of each gram after the three before it."""
        share = np.full((len(grams), len(self.languages)), 1 / 256)
        for order, (codes, seen, contexts, total, distinct) in enumerate(self.orders):
            gram = grams & ((1 << 8 * (order + 1)) - 1)
            at = np.minimum(np.searchsorted(codes, gram), len(codes) - 1)
            n = np.where((codes[at] == gram)[:, None], seen[at], 0)
            at = np.minimum(np.searchsorted(contexts, gram >> 8), len(contexts) - 1)
            known = (contexts[at] == gram >> 8)[:, None] & (total[at] > 0)
            below = np.where(known, total[at] + distinct[at], 1)
            share = np.where(known, np.where(n > 0, n / below, distinct[at] / below * share), share)
        return -np.log2(share)

    def text_bits(self, block: TextBlock) -> np.ndarray:
        """Code length of each text (row) in each language (column)."""
        pairs, first, last = byte_grams(block)
        known = self.pair[pairs]
        row = np.append(self.row[known[:-2] * self.width + known[2:]], 0)
        bounds = np.stack([first, last], axis=1).ravel()
        out = np.stack([np.add.reduceat(bits[row], bounds)[::2] for bits in self.bits], axis=1).astype(np.float64)
        out[first == last] = 0
        new = np.flatnonzero(row[:-1] == 0)
        text = np.searchsorted(first, new, side="right") - 1
        new, text = new[new < last[text]], text[new < last[text]]
        grams, which = np.unique(pairs[new].astype(np.int64) << 16 | pairs[new + 2], return_inverse=True)
        np.add.at(out, text, self.code_lengths(grams)[which])
        return out


def fit(labelled: DataFrame, label: str = "lang", text_col: str = "text") -> ContextTrees | None:
    """Context trees of the labelled texts, whose number the caller bounds; None without any text."""
    counts = count_grams(labelled, label, text_col).toPandas()
    if counts.empty:
        return None
    return ContextTrees(counts["label"].to_numpy(), counts["gram"].to_numpy(), counts["n"].to_numpy())


def identify(docs: DataFrame, trees: ContextTrees | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text: id_col, lang_pred, score and bits_per_byte.

    score is the chance of the language among the known ones, if all are equally
    frequent. bits_per_byte is the code length in that language: text in none of
    them needs many. A text that is null or has no letter is `und` with score 0.
    One row comes back for each row of docs; other columns are left out.
    """
    names = [id_col, "lang_pred", "score", "bits_per_byte"]
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                rows = slice(block.first_row, block.first_row + len(block))
                language = np.full(len(block), UNKNOWN, dtype=object)
                score, rate = np.zeros(len(block)), np.zeros(len(block))
                lettered = batch.column(2).to_numpy(zero_copy_only=False)[rows].astype(bool)
                if trees is not None and lettered.any():
                    bits = trees.text_bits(block)
                    least = bits.min(axis=1)
                    chance = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
                    language[lettered] = trees.languages[bits.argmin(axis=1)][lettered]
                    score[lettered] = chance[lettered]
                    rate[lettered] = (least / np.maximum(np.diff(block.starts), 1))[lettered]
                ids = batch.column(0)[rows]
                columns = [ids, pa.array(language, pa.string()), pa.array(score), pa.array(rate)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    lettered = F.coalesce(F.col(text_col).rlike(HAS_LETTER), F.lit(False))
    texts = docs.select(id_col, text_col, lettered.alias("_lettered"))
    id_type = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(predict, f"`{id_col}` {id_type}, lang_pred string, score double, bits_per_byte double")


def train_on_documents(docs: DataFrame, most: int = TRAINING_DOCS) -> ContextTrees | None:
    """Fit on a bounded sample of the labelled documents outside the held-out quarter."""
    labelled = docs.where(~held_out() & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    return fit(sample_per_label(labelled, "lang", most))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text, with trees that never saw the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs, train_on_documents(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte")


def drop_unidentified(
    docs: DataFrame, trees: ContextTrees, most_bits: float = MOST_BITS_PER_BYTE, text_col: str = "text"
) -> DataFrame:
    """The rows of docs whose text is in one of the known languages, with all their columns.

    Texts that are null, have no letter or need more than most_bits per byte in every language go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(place)):
                bits = shared.value.text_bits(block).min(axis=1)
                known = bits <= most_bits * np.diff(block.starts)
                yield batch.slice(block.first_row, len(block)).filter(pa.array(known))

    return docs.where(F.col(text_col).rlike(HAS_LETTER)).mapInArrow(keep, docs.schema)
