"""A run-compressed Burrows-Wheeler index of text segments, for finding long repeats.

The transform lists the byte before each position, sorted by what follows. Where it
runs on with the same byte, the positions one byte to the left share one byte more,
so all matches of a run are parts of matches found there. Only the ends of runs are
therefore sorted out and compared; their matches, streamed over the text, give the
longest match of every position. In repetitive text, runs are few.
"""

from __future__ import annotations

import numpy as np

PACKED = 8
#: Matches are first grouped by this many bytes; the order of the groups doesn't matter.
GROUPED = 64
#: Ends a segment; UTF-8 has no such byte.
END = 255


def mixed_groups(before: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Members of groups of two or more that don't all follow the same byte; a segment's start follows none."""
    heads = np.flatnonzero(opens)
    if not len(heads):
        return np.zeros(0, dtype=bool)
    mixed = np.maximum.reduceat(before, heads) != np.minimum.reduceat(before, heads)
    mixed |= np.maximum.reduceat(before, heads) == END
    size = np.diff(np.append(heads, len(before)))
    return np.repeat(mixed & (size > 1), size)


def long_matches(data: np.ndarray, starts: np.ndarray, least: int, prefix_hashes: np.ndarray) -> np.ndarray:
    """Mark the bytes covered by strings of `least` bytes that occur twice or more in the segments.

    Segment i is data[starts[i]:starts[i + 1]] and ends with END. prefix_hashes has a
    hash of the min(least, GROUPED) bytes from each position on.
    """
    windows = np.maximum(np.diff(starts) - least, 0)
    at = np.arange(windows.sum()) + np.repeat(starts[:-1] - (np.cumsum(windows) - windows), windows)
    at = at[np.argsort(prefix_hashes[at])]
    opens = np.append(True, prefix_hashes[at[1:]] != prefix_hashes[at[:-1]])[: len(at)]
    before = np.where(at > 0, data[at - 1], END)
    some = mixed_groups(before, opens)
    at, opens, before = at[some], opens[some], before[some]
    shared = np.zeros(len(at), dtype=np.int64)  # with the position before it in the order
    padded = np.concatenate([data, np.full(PACKED, END, dtype=np.uint8)])
    words = np.ndarray((len(data) + 1,), dtype=">u8", buffer=padded, strides=(1,))
    ends = starts[np.searchsorted(starts, at, side="right")] - 1
    places, depth = np.arange(len(at)), min(least, GROUPED)
    while len(places):
        here = at[places]
        left = ends[places] - here - depth
        word = words[np.minimum(here + depth, len(data))].astype(np.uint64)
        short = np.flatnonzero(left < PACKED)
        word[short] |= np.uint64(2**64 - 1) >> (np.uint64(8) * np.maximum(left[short], 0).astype(np.uint64))
        order = np.lexsort((left == PACKED, word, np.cumsum(opens[places])))  # END would come after any byte
        at[places], before[places], ends[places] = here[order], before[places][order], ends[places][order]
        word, left = word[order], left[order]
        over = left <= PACKED  # the segment ends within this word, so nothing follows that could match
        new = ~opens[places] & (np.append(True, word[1:] != word[:-1]) | over | np.append(False, over[:-1]))
        split = np.flatnonzero(new)
        differ = word[split] ^ word[split - 1]
        same = np.zeros(len(split), dtype=np.int64)
        for k in range(1, PACKED + 1):
            same += differ >> np.uint64(64 - 8 * k) == 0
        shared[places[split]] = depth + np.minimum(same, np.maximum(np.minimum(left[split], left[split - 1]), 0))
        opens[places[split]] = True
        places = places[mixed_groups(before[places], opens[places])]
        depth += PACKED
    ends_run = np.flatnonzero(shared >= least)
    reach = np.zeros(len(data), dtype=np.int64)
    for samples in (at[ends_run], at[ends_run - 1]):
        np.maximum.at(reach, samples, samples + shared[ends_run])
    return np.maximum.accumulate(reach) > np.arange(len(data))
