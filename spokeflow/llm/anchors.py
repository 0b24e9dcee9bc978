"""Content-defined segments: a small set of keys under which repeated passages meet.

Every run of ``window`` units (bytes or words) is given the smallest hash among the grams
inside it, its anchor. Equal runs have equal anchors, wherever they stand. Neighbouring runs
mostly share one, so a text becomes a list of segments: an anchor, the first run, and how
many runs follow. Segments, not runs, are shuffled and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
PIECE = 1 << 20  # runs handled at a time, so that very long texts take bounded memory


def gram_hashes(units: np.ndarray, gram: int, width: int = 1) -> np.ndarray:
    """A 64-bit hash of every ``gram`` neighbours, a power of two. Each of ``units`` already
    stands for ``width`` of them."""
    hashes = units
    while width < gram:
        hashes = hashes[:-width] * np.uint64(pow(FACTOR, width, 1 << 64)) + hashes[width:]
        width *= 2
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from minima within blocks of that width."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(blocks, width)
    from_left = np.minimum.accumulate(rows, axis=1).ravel()
    from_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(from_right[:count], from_left[width - 1:width - 1 + count])


def segments(units: np.ndarray, window: int, gram: int, width: int = 1) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors, first runs and numbers of runs of the segments of one text, and the hashes of
    all grams from the first segment on."""
    for at in range(0, len(units) - window + width, PIECE):
        part = units[at:at + PIECE + window - width]
        grams = gram_hashes(part, gram, width)
        anchor = running_minimum(grams, window - gram + 1)
        first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        yield anchor[first], first + at, np.diff(np.append(first, len(anchor))), grams
