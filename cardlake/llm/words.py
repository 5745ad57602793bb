"""Words of many texts at once, as positions and hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finalizer of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def keys(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd multipliers."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


PLACES = keys(1 << 12, 1)


class Words(NamedTuple):
    """``data``: the texts' UTF-8 bytes, each text followed by a line feed.  ``start``, ``end``
    and ``hash`` are by word; the words of text ``i`` are those from ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    text_end: np.ndarray


def find_words(texts: Iterable[str], lower: bool = False) -> Words:
    """Words are runs of characters other than ASCII white space; ``lower`` turns A-Z to a-z."""
    parts = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    text_end = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)
    if lower:
        data = LOWER[data]
    space = SPACE[data]
    change = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(data) and not space[0]:
        change = np.concatenate(([0], change))
    start, end = change[::2], change[1::2]
    if not len(start):
        return Words(data, start, end, np.zeros(0, np.uint64), np.zeros(len(parts) + 1, np.int64), text_end)
    length = end - start
    # Each byte times a key for its place in the word, summed by word.
    at = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    value = (data[~space].astype(np.uint64) + np.uint64(1)) * PLACES[at & (len(PLACES) - 1)]
    # Places repeat after 4,096 bytes; from there on the turn is mixed in.
    if length.max() > len(PLACES):
        far = at >= len(PLACES)
        value[far] = mixed(value[far] + (at[far] // len(PLACES)).astype(np.uint64))
    hashes = mixed(np.add.reduceat(value, np.cumsum(length) - length) + length.astype(np.uint64))
    return Words(data, start, end, hashes, np.concatenate(([0], np.searchsorted(start, text_end))), text_end)


def in_slices(texts: list[str], most: int = 1 << 20) -> Iterator[slice]:
    """Cut a list into slices of about ``most`` characters, so that arrays over them stay small."""
    first = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= most:
            yield slice(first, i + 1)
            first, total = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))
