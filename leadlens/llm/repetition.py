"""Quality rules on texts that repeat themselves.

The words of every text are sorted by suffix. Neighbours in that order share the
longest prefixes, which are the text's maximal repeated word strings; the union
of their spans says how much of the text is repetition, and the longest one how
much was pasted at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadlens.llm.text_arrays import (
    IS_SPACE,
    TextBlock,
    count_per_text,
    mix,
    span_hashes,
    text_blocks,
    word_bounds,
)
from leadlens.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
MIN_WORDS = 10
REPEAT_WORDS = 5
MAX_REPEAT_PERCENT = 20
MAX_LONGEST_REPEAT = 100

COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "longest_repeat",
    "repeat_chars",
]


def suffix_order(words: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort all suffixes of the texts; words must differ between texts.

    text_ends holds the end of each word's text. Also returns, for 1, 2, 4, ...
    words, a number for each position that is equal where those next words are.
    """
    n = len(words)
    order = np.argsort(words)
    ranks = np.empty(n, dtype=np.int64)
    opens = np.ones(n, dtype=bool)
    opens[1:] = words[order[1:]] != words[order[:-1]]
    ranks[order] = np.flatnonzero(opens)[np.cumsum(opens) - 1]
    levels, step = [ranks], 1
    while True:
        alone = opens & np.append(opens[1:], True)
        places = np.flatnonzero(~alone)
        if not len(places):
            return order, levels
        some = order[places]
        following = some + step
        inside = following < text_ends[some]
        second = np.where(inside, ranks[np.where(inside, following, 0)] + 1, 0)
        keys = ranks[some] * (n + 1) + second
        by_key = np.argsort(keys)
        order[places], keys = some[by_key], keys[by_key]
        opens[places] = np.append(True, keys[1:] != keys[:-1])
        ranks = ranks.copy()
        starts = np.flatnonzero(opens[places])
        ranks[order[places]] = places[starts][np.cumsum(opens[places]) - 1]
        levels.append(ranks)
        step *= 2


def repeated_spans(words: np.ndarray, text_ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length in words of every repeat of at least `least` words that a suffix shares with a neighbour."""
    order, levels = suffix_order(words, text_ends)
    coarse = levels[min(least.bit_length() - 1, len(levels) - 1)]
    close = np.flatnonzero(coarse[order[1:]] == coarse[order[:-1]])
    first, second = order[close], order[close + 1]
    shared = np.zeros(len(first), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = first + shared, second + shared
        inside = (a < text_ends[first]) & (b < text_ends[second])
        same = inside & (levels[level][np.where(inside, a, 0)] == levels[level][np.where(inside, b, 0)])
        shared += same << level
    keep = shared >= least
    return np.concatenate([first[keep], second[keep]]), np.tile(shared[keep], 2)


def block_measures(block: TextBlock) -> dict[str, np.ndarray]:
    """The measures of COLUMNS for each text of a block."""
    data, starts = block.data, block.starts
    first, last, text_words = word_bounds(block)
    n_words = np.diff(text_words)
    text = np.repeat(np.arange(len(block)), n_words)
    own = mix(np.arange(len(block), dtype=np.uint64))
    out = {"n_words": n_words}
    continued = count_per_text(np.flatnonzero((data & 0xC0) == 0x80), starts)
    out["word_chars"] = np.diff(starts) - count_per_text(np.flatnonzero(IS_SPACE[data]), starts) - continued
    out["n_symbols"] = count_per_text(np.flatnonzero(SYMBOLS[data]), starts)

    breaks = np.flatnonzero(data == 0x0A)
    opens = np.unique(np.concatenate([starts[:-1], breaks + 1]))
    line_text = np.searchsorted(starts, opens, side="right") - 1
    inside = line_text < len(block)
    opens, line_text = opens[inside], line_text[inside]
    closes = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, opens)], starts[line_text + 1])
    worded = np.searchsorted(first, closes) > np.searchsorted(first, opens)
    opens, closes, line_text = opens[worded], closes[worded], line_text[worded]
    _, kept = np.unique(span_hashes(data, opens, closes) ^ own[line_text], return_index=True)
    out["n_dup_lines"] = np.bincount(line_text, minlength=len(block)) - np.bincount(
        line_text[kept], minlength=len(block)
    )

    spans, length = repeated_spans(mix(span_hashes(data, first, last) ^ own[text]), text_words[1:][text], REPEAT_WORDS)
    depth = np.bincount(spans, minlength=len(first) + 1) - np.bincount(spans + length, minlength=len(first) + 1)
    covered = np.flatnonzero(np.cumsum(depth[:-1]) > 0)
    out["n_repeat_words"] = count_per_text(covered, text_words)
    out["longest_repeat"] = np.zeros(len(block), dtype=np.int64)
    np.maximum.at(out["longest_repeat"], text[spans], length)
    out["repeat_chars"] = np.bincount(text[covered], last[covered] - first[covered], len(block)).astype(np.int64)
    return out


def repetition_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every whole text: id_col and the long columns of COLUMNS.

    Null and empty texts measure 0 throughout. One row comes back for each row of
    docs, repeated rows included; other columns of docs are left out.
    repeat_chars counts the bytes of the words that repeated spans cover.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = block_measures(block)
                ids = batch.column(0).slice(block.first_row, len(block))
                columns = [ids, *(pa.array(found[c], pa.int64()) for c in COLUMNS)]
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, *COLUMNS])

    texts = docs.select(id_col, text_col)
    id_type = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(measure, f"`{id_col}` {id_type}, " + ", ".join(f"{c} long" for c in COLUMNS))


def quality_verdicts(
    spark: SparkSession, data_dir: str, max_longest_repeat: int = MAX_LONGEST_REPEAT
) -> DataFrame:
    """Judge every document by its length and by how much of it repeats.

    A document fails on fewer than 10 words, on more than 20% of its words in
    repeats of 5 words or more, or on a repeat longer than max_longest_repeat words.
    """
    measured = repetition_measures(read_table(spark, data_dir, "documents"))
    base = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return measured.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"({base}) AS base_failed",
        f"NOT ({base}) AND longest_repeat <= {int(max_longest_repeat)} AS kept",
        "longest_repeat",
        "repeat_chars",
    )
