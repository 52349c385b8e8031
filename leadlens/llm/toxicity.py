"""Toxicity scores of whole documents from a bidirectional recurrent network.

Every text is read in overlapping windows of words; its score is that of its
worst window, so one insult in a long text counts as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.gated_reader import GatedReader, read_words, sigmoid, windows
from leadlens.llm.sampling import held_out, sample_per_label
from leadlens.llm.text_arrays import TextBlock, text_blocks
from leadlens.sources.tables import read_table

WINDOW, STRIDE = 32, 24
#: Training documents of each label, and the longest text (in characters) among them.
TRAINING_DOCS = 800
TRAINING_CHARS = 20_000
EPOCHS = 7
#: Share of all windows in the first pass, and of unsuspicious clean windows in the later ones.
FIRST_SHARE, CLEAN_SHARE = 0.5, 0.05
CLEAR_LOGIT = -3
#: Few texts are read again and again until the first pass has taken so many steps.
FIRST_STEPS = 40
BATCH = 256
LEARNING_RATE = 0.01
THRESHOLD = 0.3


def window_logits(reader: GatedReader, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Logit and text of each window of a block."""
    words = read_words(block)
    start, length, text = windows(words.text_words, WINDOW, STRIDE)
    inputs, last = reader.inputs(words), max(len(words.number) - 1, 0)
    found = [np.zeros(0, dtype=np.float32)]
    for at in range(0, len(start), 1 << 14):
        places = words.number[np.minimum(start[at : at + (1 << 14), None] + np.arange(WINDOW), last)]
        found.append(reader.read(inputs, places, length[at : at + (1 << 14)])["logit"])
    return np.concatenate(found), text


def worst_windows(reader: GatedReader, block: TextBlock) -> np.ndarray:
    """The highest logit of each text's windows; -inf without a word."""
    logits, text = window_logits(reader, block)
    worst = np.full(len(block), -np.inf)
    np.maximum.at(worst, text, logits)
    return worst


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 11) -> tuple[GatedReader, float, float]:
    """Fit the network on labelled texts; also returns scale and offset of the texts' scores.

    A toxic text need not be toxic throughout. So after a first pass in which
    every window has its text's label, a toxic text teaches by its worst window
    alone, and clean texts by those windows that look worst and some others.
    """
    block = next(text_blocks(texts, 1 << 40))
    words = read_words(block)
    reader, rng = GatedReader(words, seed), np.random.default_rng(seed)
    start, length, text = windows(words.text_words, WINDOW, STRIDE)
    places = words.number[np.minimum(start[:, None] + np.arange(WINDOW), len(words.number) - 1)]
    first = {k: np.zeros_like(v) for k, v in reader.weights.items()}
    second, step = {k: np.zeros_like(v) for k, v in first.items()}, 0
    lesson = np.flatnonzero(rng.random(len(start)) < FIRST_SHARE)
    weight = np.where(toxic, max(1, min(10, (~toxic).sum() / max(1, toxic.sum()))), 1)
    for epoch in range(EPOCHS):
        if step >= FIRST_STEPS:
            logits, _ = window_logits(reader, block)
            worst = np.full(len(block), -np.inf)
            np.maximum.at(worst, text, logits)
            clean = ~toxic[text] & ((logits > CLEAR_LOGIT) | (rng.random(len(text)) < CLEAN_SHARE))
            lesson = np.flatnonzero(clean | (toxic[text] & (logits == worst[text])))
        for batch in np.array_split(rng.permutation(lesson), max(1, len(lesson) // BATCH)):
            chosen, numbers = np.unique(places[batch], return_inverse=True)
            numbers = numbers.reshape(len(batch), WINDOW)
            some = words.only(chosen)
            out = reader.read(reader.inputs(some), numbers, length[batch], keep=True)
            error = (sigmoid(out["logit"]) - toxic[text[batch]]) * weight[text[batch]] / len(batch)
            grads = reader.gradients(some, numbers, length[batch], error.astype(np.float32), out)
            step += 1
            for name, grad in grads.items():
                first[name] += 0.1 * (grad - first[name])
                second[name] += 0.01 * (grad * grad - second[name])
                size = np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8
                reader.weights[name] -= LEARNING_RATE * first[name] / (1 - 0.9**step) / size
    return reader, *calibrate(worst_windows(reader, block), toxic)


def calibrate(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Scale and offset that turn a text's worst logit into the log-odds of its label."""
    known = np.isfinite(worst)
    x, y = np.clip(worst[known], -20, 20), toxic[known]
    scale, offset = 1.0, 0.0
    for _ in range(2000):
        error = sigmoid(scale * x + offset) - y
        scale, offset = scale - 0.02 * float(error @ x) / len(x), offset - 0.1 * float(error.mean())
    return max(scale, 1e-3), offset


def score(
    docs: DataFrame, model: tuple[GatedReader, float, float] | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every whole text: id_col and score, the chance that the text is labelled toxic.

    Texts without a word get the lowest score, and all texts 0 without a model.
    One row comes back for each row of docs; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                chance = np.zeros(len(block))
                if model is not None:
                    reader, scale, offset = model
                    chance = sigmoid(scale * np.clip(worst_windows(reader, block), -20, 20) + offset)
                ids = batch.column(0).slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays([ids, pa.array(chance, pa.float64())], names=[id_col, "score"])

    texts = docs.select(id_col, text_col)
    return texts.mapInArrow(score_batches, f"`{id_col}` {texts.schema[0].dataType.simpleString()}, score double")


def train_on_documents(
    docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS
) -> tuple[GatedReader, float, float] | None:
    """Train on at most about 2 * most labelled documents outside the held-out quarter; None without any."""
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = sample_per_label(known, "toxic", most).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, TRAINING_CHARS))
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toArrow()
    if not rows.num_rows:
        return None
    return train(rows["text"].combine_chunks(), rows["toxic"].to_numpy() == 1)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a network that never saw the held-out quarter's labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score(docs, train_on_documents(docs, read_table(spark, data_dir, "labels")))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
