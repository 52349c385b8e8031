"""A small bidirectional gated recurrent network with attention pooling, in NumPy.

It reads windows of words. A word's input is its own embedding beside the mean
embedding of the character strings in it, so the network also recognises
inflected and compound forms that it has never met. Words and strings that few
training texts hold have no embedding: nothing can be learned from them but the
texts themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from leadlens.llm.text_arrays import LOWER_ASCII, TextBlock, span_hashes, word_bounds

#: Training texts that must hold a word or a character string for it to get an embedding.
LEAST_TEXTS = 5
GRAM = 4
EMBEDDING = 8
HIDDEN = 8
#: ASCII characters that are neither letter nor digit stand between words.
BETWEEN_WORDS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Words:
    """The distinct words of some texts, and where each occurs."""

    hashes: np.ndarray
    grams: np.ndarray  # hashes of all their character strings, one word after another
    gram_starts: np.ndarray
    number: np.ndarray  # of the distinct word at each place
    text_words: np.ndarray  # first place of each text

    def only(self, chosen: np.ndarray) -> Words:
        """The chosen distinct words, numbered anew; they occur nowhere."""
        stop = np.append(self.gram_starts[1:], len(self.grams))[chosen]
        count = stop - self.gram_starts[chosen]
        starts = np.cumsum(count) - count
        grams = self.grams[np.arange(count.sum()) + np.repeat(self.gram_starts[chosen] - starts, count)]
        return Words(self.hashes[chosen], grams, starts, chosen[:0], chosen[:0])


def read_words(block: TextBlock) -> Words:
    data = LOWER_ASCII[block.data]
    first, last, text_words = word_bounds(TextBlock(data, block.starts, 0), BETWEEN_WORDS)
    hashes, sample, number = np.unique(span_hashes(data, first, last), return_index=True, return_inverse=True)
    first, last = first[sample], last[sample]
    count = np.maximum(last - first - GRAM + 1, 1)
    starts = np.cumsum(count) - count
    place = np.arange(count.sum()) + np.repeat(first - starts, count)
    grams = span_hashes(data, place, np.minimum(place + GRAM, np.repeat(last, count)))
    return Words(hashes, grams, starts, number, text_words)


def common_hashes(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The hashes that occur in at least LEAST_TEXTS texts, sorted."""
    order = np.lexsort((texts, hashes))
    hashes, texts = hashes[order], texts[order]
    first = np.append(True, (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1]))[: len(hashes)]
    values, count = np.unique(hashes[first], return_counts=True)
    return values[count >= LEAST_TEXTS]


def known_numbers(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """1 and up for the known hashes, 0 for the others."""
    if not len(known):
        return np.zeros(len(hashes), dtype=np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at + 1, 0)


def windows(text_words: np.ndarray, width: int, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, number of words and text of every window.

    Windows start every `stride` words; the last one of a text ends with the
    text. Each text with a word has at least one.
    """
    size = np.diff(text_words)
    count = np.where(size > 0, np.maximum(-(-(size - width) // stride), 0) + 1, 0)
    text = np.repeat(np.arange(len(size)), count)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    offset = np.minimum(step * stride, np.maximum(size[text] - width, 0))
    return text_words[text] + offset, np.minimum(size[text], width), text


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class GatedReader:
    """Weights of the network; both directions lie side by side in the first axis."""

    def __init__(self, words: Words, seed: int = 7):
        """Random weights, with embeddings for what is common in the training texts' words."""
        rng = np.random.default_rng(seed)
        text = np.repeat(np.arange(len(words.text_words) - 1), np.diff(words.text_words))
        self.known_words = common_hashes(words.hashes[words.number], text)
        count = np.diff(np.append(words.gram_starts, len(words.grams)))
        pairs = np.unique(words.number.astype(np.int64) * len(words.text_words) + text)
        of_word, text = np.divmod(pairs, len(words.text_words))
        size = count[of_word]
        place = np.arange(size.sum()) + np.repeat(words.gram_starts[of_word] - (np.cumsum(size) - size), size)
        self.known_grams = common_hashes(words.grams[place], np.repeat(text, size))

        def weights(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.weights = {
            "words": weights(len(self.known_words) + 1, EMBEDDING, scale=0.1),
            "grams": weights(len(self.known_grams) + 1, EMBEDDING, scale=0.1),
            "inward": weights(2, 2 * EMBEDDING, 3 * HIDDEN, scale=0.3),
            "bias": np.zeros((2, 1, 3 * HIDDEN), dtype=np.float32),
            "gates": weights(2, HIDDEN, 2 * HIDDEN, scale=0.3),
            "recall": weights(2, HIDDEN, HIDDEN, scale=0.3),
            "attention": weights(2 * HIDDEN, scale=0.3),
            "verdict": weights(2 * HIDDEN, scale=0.3),
            "offset": np.zeros(1, dtype=np.float32),
        }
        self.weights["words"][0] = self.weights["grams"][0] = 0

    def inputs(self, words: Words) -> np.ndarray:
        """Embedding of each distinct word beside that of its character strings."""
        w = self.weights
        if not len(words.hashes):
            return np.zeros((0, 2 * EMBEDDING), dtype=np.float32)
        sums = np.add.reduceat(w["grams"][known_numbers(words.grams, self.known_grams)], words.gram_starts, axis=0)
        count = np.diff(np.append(words.gram_starts, len(words.grams)))
        return np.concatenate([w["words"][known_numbers(words.hashes, self.known_words)], sums / count[:, None].astype(np.float32)], axis=1)

    def read(self, inputs: np.ndarray, places: np.ndarray, length: np.ndarray, keep: bool = False) -> dict:
        """Score windows; places gives each window's (row) distinct word numbers, of which `length` count.

        keep: also return what gradients() needs.
        """
        w, width = self.weights, places.shape[1]
        driven = np.matmul(inputs, w["inward"]) + w["bias"]
        states = np.empty((2, width, len(places), HIDDEN), dtype=np.float32)
        kept, short = [], length.min() < width
        for way, order in enumerate((range(width), range(width - 1, -1, -1))):
            h = np.zeros((len(places), HIDDEN), dtype=np.float32)
            for t in order:
                drive = driven[way][places[:, t]]
                gates = sigmoid(drive[:, : 2 * HIDDEN] + h @ w["gates"][way])
                stay, recall = gates[:, :HIDDEN], gates[:, HIDDEN:]
                memory = h @ w["recall"][way]
                new = np.tanh(drive[:, 2 * HIDDEN :] + recall * memory)
                following = new + stay * (h - new)
                if short:
                    following = np.where((t < length)[:, None], following, h)
                if keep:
                    kept.append((way, t, h, stay, recall, memory, new))
                states[way, t] = h = following
        appeal = states[0] @ w["attention"][:HIDDEN] + states[1] @ w["attention"][HIDDEN:]
        if short:
            appeal[np.arange(width)[:, None] >= length] = -np.inf
        share = np.exp(appeal - appeal.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.concatenate([np.einsum("tb,tbh->bh", share, s) for s in states], axis=1)
        out = {"logit": pooled @ w["verdict"] + w["offset"]}
        return out | ({"inputs": inputs, "states": states, "share": share, "pooled": pooled, "kept": kept} if keep else {})

    def gradients(self, words: Words, places: np.ndarray, length: np.ndarray, error: np.ndarray, out: dict) -> dict:
        """Derivatives of the loss by the weights; error is the loss's derivative by each window's logit."""
        w, width, inputs = self.weights, places.shape[1], out["inputs"]
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["verdict"], grads["offset"] = error @ out["pooled"], error.sum(keepdims=True)
        by_pool = error[:, None] * w["verdict"]
        parts = (by_pool[:, :HIDDEN], by_pool[:, HIDDEN:])
        value = sum(np.einsum("tbh,bh->tb", s, p) for s, p in zip(out["states"], parts, strict=True))
        by_appeal = out["share"] * (value - (out["share"] * value).sum(axis=0))
        grads["attention"] = np.concatenate([np.einsum("tb,tbh->h", by_appeal, s) for s in out["states"]])
        by_driven = np.zeros((2, len(inputs), 3 * HIDDEN), dtype=np.float32)
        flow = [np.zeros((len(places), HIDDEN), dtype=np.float32) for _ in range(2)]
        inside = np.arange(width)[:, None] < length
        for way, t, h, stay, recall, memory, new in reversed(out["kept"]):
            half = w["attention"][way * HIDDEN : (way + 1) * HIDDEN]
            here = flow[way] + out["share"][t][:, None] * parts[way] + by_appeal[t][:, None] * half
            by_new = here * (1 - stay) * (1 - new * new)
            by_stay = here * (h - new) * stay * (1 - stay)
            by_recall = by_new * memory * recall * (1 - recall)
            drive = np.concatenate([by_stay, by_recall, by_new], axis=1) * inside[t][:, None]
            by_memory = by_new * recall * inside[t][:, None]
            grads["gates"][way] += h.T @ drive[:, : 2 * HIDDEN]
            grads["recall"][way] += h.T @ by_memory
            back = here * stay + drive[:, : 2 * HIDDEN] @ w["gates"][way].T + by_memory @ w["recall"][way].T
            flow[way] = np.where(inside[t][:, None], back, here)
            order = np.argsort(places[:, t], kind="stable")
            heads = np.flatnonzero(np.diff(places[order, t], prepend=-1))
            by_driven[way][places[order[heads], t]] += np.add.reduceat(drive[order], heads, axis=0)
        grads["bias"] = by_driven.sum(axis=1, keepdims=True)
        grads["inward"] = np.matmul(inputs.T, by_driven)
        by_input = np.matmul(by_driven, w["inward"].transpose(0, 2, 1)).sum(axis=0)
        np.add.at(grads["words"], known_numbers(words.hashes, self.known_words), by_input[:, :EMBEDDING])
        count = np.diff(np.append(words.gram_starts, len(words.grams)))
        spread = by_input[:, EMBEDDING:] / count[:, None].astype(np.float32)
        np.add.at(grads["grams"], known_numbers(words.grams, self.known_grams), np.repeat(spread, count, axis=0))
        grads["words"][0] = grads["grams"][0] = 0
        return grads
