"""Byte-level byte-pair encoding and decoding of document texts.

Each piece of the split pattern is encoded on its own. Its merges run on a
segment tree whose leaves are the byte positions and hold the rank of the pair
that starts there: the root gives the leftmost pair of lowest rank, and a merge
changes only the leaves of its live neighbours, so a piece of n bytes takes
O(n log n) steps however long it is. The distinct pieces of a block of texts
are encoded together, one merge of each at a time.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.text_arrays import TextBlock, span_hashes, text_blocks
from leadlens.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Pieces up to this many bytes are encoded together, longer ones one by one.
SHORT_PIECE = 64
LETTER, NUMBER, OTHER, SPACE = range(4)
#: Endings that stand as pieces of their own after an apostrophe.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def character_kinds() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    kind = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    kinds = np.array([kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], dtype=np.uint8)
    kinds[[*range(0x09, 0x0E), 0x85]] = SPACE
    return kinds


def piece_starts(block: TextBlock, kinds: np.ndarray) -> np.ndarray:
    """Byte positions where the pieces of a block's texts start.

    Equals the split pattern: contractions; letters, numbers or other symbols
    with one leading space; white space, whose last character stands alone (or
    leads the next piece, if it is a space) where text follows.
    """
    at = np.flatnonzero((block.data & 0xC0) != 0x80)
    points = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), dtype="<u4")
    n = len(points)
    if n == 0:
        return at
    kind = kinds[points]
    opens = np.zeros(n + 1, dtype=bool)
    opens[np.searchsorted(at, block.starts)] = True
    starts = opens[:-1].copy()
    starts[1:] |= kind[1:] != kind[:-1]
    runs = np.flatnonzero(starts)
    # The last white space before other text leaves its run; a plain space joins what follows.
    follows = runs[(kind[runs] != SPACE) & ~opens[runs]]
    follows = follows[kind[follows - 1] == SPACE]
    starts[follows - 1] = True
    joined = follows[points[follows - 1] == 0x20]
    starts[joined] = False
    quotes = np.flatnonzero((points == 0x27) & starts)
    quotes = quotes[quotes + 1 < n]
    quotes = quotes[starts[quotes + 1] & ~opens[quotes + 1]]
    following = points[quotes + 1]
    third = np.where((quotes + 2 < n) & ~opens[np.minimum(quotes + 2, n)], points[np.minimum(quotes + 2, n - 1)], 0)
    short = np.isin(following, [ord(c) for c in SHORT_ENDINGS])
    long = np.zeros(len(quotes), dtype=bool)
    for first, second in LONG_ENDINGS:
        long |= (following == ord(first)) & (third == ord(second))
    for found, letters in ((quotes[short], 1), (quotes[long], 2)):
        starts[found + 1] = False
        after = found + 1 + letters
        starts[after[after < n]] |= kind[after[after < n]] == LETTER
    return at[starts]


def merge_pairs(piece: bytes, ranks: dict[bytes, int], top_rank: int) -> list[int]:
    """Merge the leftmost pair of lowest rank until no pair has a rank; top_rank is the largest rank."""
    n = len(piece)
    if n < 2:
        return [ranks[piece]] if n else []
    none = (top_rank + 1) * n  # above every key rank * n + position
    leaves = 1 << (n - 2).bit_length()
    following, preceding = list(range(1, n + 2)), list(range(-1, n))
    tree = [none] * (2 * leaves)
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[leaves + i] = rank * n + i
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(position: int, key: int) -> None:
        node = leaves + position
        tree[node] = key
        while node > 1:
            key = min(key, tree[node ^ 1])
            node >>= 1
            if tree[node] == key:
                return
            tree[node] = key

    def pair_key(start: int, stop: int) -> int:
        rank = ranks.get(piece[start:stop])
        return none if rank is None else rank * n + start

    while tree[1] < none:
        left = tree[1] % n
        right = following[left]
        after = following[right]
        following[left] = after
        preceding[after] = left
        if right < n - 1:
            put(right, none)
        put(left, pair_key(left, following[after]) if after < n else none)
        if preceding[left] >= 0:
            put(preceding[left], pair_key(preceding[left], after))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : following[at]]])
        at = following[at]
    return ids


class PairRanks:
    """The rank of the token that two neighbouring tokens make, looked up for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1
        pairs = {
            ranks[token[:cut]] * self.none + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.bits = np.uint64(64 - (4 * len(pairs) + 1).bit_length())
        slots = 1 << (64 - int(self.bits))
        self.keys, self.ranks = np.full(slots + 1, -1, dtype=np.int64), np.full(slots + 1, self.none, dtype=np.int32)
        keys, values = np.array([*pairs], dtype=np.int64), np.array([*pairs.values()], dtype=np.int32)
        slot = self._slot(keys)
        while len(keys):  # the first key of each free slot takes it, the others try the next slot
            free = np.flatnonzero(self.keys[slot] == -1)
            taken = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[taken]], self.ranks[slot[taken]] = keys[taken], values[taken]
            rest = np.ones(len(keys), dtype=bool)
            rest[taken] = False
            keys, values, slot = keys[rest], values[rest], (slot[rest] + 1) % slots
        self.slots = slots

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.bits).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.none + right
        slot = self._slot(keys)
        seen, found = self.keys[slot], self.ranks[slot]
        rest = np.flatnonzero((seen != keys) & (seen != -1))
        found[seen != keys] = self.none
        while len(rest):
            slot[rest] = (slot[rest] + 1) % self.slots
            seen = self.keys[slot[rest]]
            hit = seen == keys[rest]
            found[rest[hit]] = self.ranks[slot[rest[hit]]]
            rest = rest[~hit & (seen != -1)]
        return found


class Encoder:
    """Encodes blocks of texts by one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.kinds, self.pairs = ranks, character_kinds(), PairRanks(ranks)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        tokens = sorted(ranks, key=ranks.__getitem__)
        ends = np.cumsum([len(t) for t in tokens])
        hashes = span_hashes(np.frombuffer(b"".join(tokens), dtype=np.uint8), np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(hashes)
        self.token_hashes = hashes[order]
        self.token_ids = np.array([ranks[t] for t in tokens], dtype=np.int32)[order]

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the block, and where each text's ids start."""
        first = piece_starts(block, self.kinds)
        last = np.append(first[1:], len(block.data))[: len(first)]
        _, sample, piece = np.unique(span_hashes(block.data, first, last), return_index=True, return_inverse=True)
        ids, counts = self._distinct(block.data, first[sample], last[sample])
        offsets = np.cumsum(counts) - counts
        per_piece = counts[piece]
        ends = np.cumsum(per_piece)
        where = np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[piece] - (ends - per_piece), per_piece)
        text_starts = np.concatenate([[0], ends])[np.searchsorted(first, block.starts)]
        return ids[where], text_starts

    def _distinct(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the pieces data[first:last], one after another, and their number in each piece."""
        length = last - first
        hashes = span_hashes(data, first, last)
        slot = np.minimum(np.searchsorted(self.token_hashes, hashes), len(self.token_hashes) - 1)
        whole = self.token_hashes[slot] == hashes
        counts = np.ones(len(first), dtype=np.int64)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [
            (np.flatnonzero(whole), np.zeros(whole.sum(), dtype=np.int64), self.token_ids[slot[whole]])
        ]
        size = 2
        while size <= SHORT_PIECE:
            some = np.flatnonzero(~whole & (length <= size) & (length > size // 2))
            if len(some):
                row, place, ids = self._merge_together(data, first[some], length[some], size)
                counts[some] = np.bincount(row, minlength=len(some))
                found.append((some[row], place, ids))
            size *= 2
        for piece in np.flatnonzero(~whole & (length > SHORT_PIECE)):
            ids = merge_pairs(data[first[piece] : last[piece]].tobytes(), self.ranks, self.pairs.none - 1)
            counts[piece] = len(ids)
            found.append((np.full(len(ids), piece), np.arange(len(ids)), np.array(ids, dtype=np.int32)))
        out = np.empty(counts.sum(), dtype=np.int32)
        offsets = np.cumsum(counts) - counts
        for pieces, place, ids in found:
            out[offsets[pieces] + place] = ids
        return out, counts

    def _merge_together(
        self, data: np.ndarray, first: np.ndarray, length: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """merge_pairs() on many pieces of at most size bytes; gives row, place in the row, and id of each token.

        Every piece has a tree of 2 * size nodes, and size + 1 links to the next and previous live position.
        """
        rows, links = len(first), size + 2
        place = np.arange(size)
        inside = place < length[:, None]
        tokens = np.zeros((rows, links), dtype=np.int32)
        tokens[:, :size] = np.where(inside, self.bytes[data[np.minimum(first[:, None] + place, len(data) - 1)]], 0)
        none = self.pairs.none * size
        tree = np.full((rows, 2 * size), none, dtype=np.int32)
        row, left = np.nonzero(place < length[:, None] - 1)
        rank = self.pairs.of(tokens[row, left], tokens[row, left + 1])
        tree[row, size + left] = np.where(rank < self.pairs.none, rank * size + left, none)
        level = size
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        following = np.tile(np.arange(1, links + 1, dtype=np.int32), (rows, 1))
        preceding = np.tile(np.arange(-1, links - 1, dtype=np.int32), (rows, 1))
        live = inside.copy()
        flat_tree, flat_tokens = tree.ravel(), tokens.ravel()
        flat_next, flat_before, flat_live = following.ravel(), preceding.ravel(), live.ravel()

        def put(base: np.ndarray, position: np.ndarray, key: np.ndarray) -> None:
            node = position + size
            flat_tree[base + node] = key
            while node[0] > 1:  # every leaf is equally deep
                key = np.minimum(key, flat_tree[base + (node ^ 1)])
                node = node >> 1
                flat_tree[base + node] = key

        def pair_keys(link: np.ndarray, start: np.ndarray, stop: np.ndarray, there: np.ndarray) -> np.ndarray:
            rank = self.pairs.of(flat_tokens[link + start], flat_tokens[link + stop])
            return np.where(there & (rank < self.pairs.none), rank * size + start, none).astype(np.int32)

        todo = np.flatnonzero(tree[:, 1] < none)
        while len(todo):
            base, link, end = todo * (2 * size), todo * links, length[todo]
            key = flat_tree[base + 1]
            left = key % size
            right = flat_next[link + left]
            after = flat_next[link + right]
            flat_tokens[link + left] = key // size
            flat_next[link + left] = after
            flat_before[link + after] = left
            flat_live[todo * size + right] = False
            before = flat_before[link + left]
            put(base, right, np.full(len(todo), none, dtype=np.int32))
            put(base, left, pair_keys(link, left, after, after < end))
            has = np.flatnonzero(before >= 0)
            if len(has):
                put(base[has], before[has], pair_keys(link[has], before[has], left[has], True))
            todo = todo[flat_tree[base + 1] < none]
        row, position = np.nonzero(live)
        per_row = live.sum(axis=1)
        return row, np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row), tokens[row, position]


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: id_col, n_tokens and token_ids (packed little-endian unsigned 32-bit).

    Null and empty texts give zero tokens. One row comes back for each row of docs,
    repeated rows included; other columns of docs are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                encoder = encoder or Encoder(shared.value)
                ids, starts = encoder.encode(block)
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(block), [None, pa.py_buffer(starts * 4), pa.py_buffer(ids.astype("<u4"))]
                ).cast(pa.binary())
                columns = [batch.column(0).slice(block.first_row, len(block)), pa.array(np.diff(starts)), packed]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [id_col, "n_tokens", "token_ids"]
    texts = docs.select(F.col(id_col), F.col(text_col))
    id_type = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(encode_batches, f"`{id_col}` {id_type}, n_tokens long, token_ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id") -> DataFrame:
    """Add decoded, the bytes that the packed token_ids stand for, to the rows of encode()."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: raw for raw, rank in shared.value.items()}.__getitem__
        for batch in batches:
            packed = (np.frombuffer(ids.as_buffer(), dtype="<u4").tolist() for ids in batch.column(2))
            texts = pa.array([b"".join(map(token, ids)) for ids in packed], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=names)

    names = [id_col, "n_tokens", "token_ids", "decoded"]
    rows = encoded.select(*names[:3])
    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(decode_batches, f"`{id_col}` {id_type}, n_tokens long, token_ids binary, decoded binary")


def rank_file(folder: str | None = None) -> str:
    """The rank file in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; report its token count and the digests of ids and decoded bytes."""
    ranks = read_ranks(rank_file(tokenizer_dir))
    decoded = decode(encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
