"""Hashes of words and word n-grams, computed on whole columns of texts with numpy.

Words are what lies between ASCII white space, with A-Z lower-cased. A hash is
64 bits wide, so texts are compared by hashes in place of strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_RADIX = 0x9E3779B97F4A7C15
#: Bytes of text that are hashed at once; bounds the memory of the arrays.
SEGMENT_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of a hash (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[65:91] = codes[97:123]
    return codes


def _powers(radix: int, n: int) -> np.ndarray:
    steps = np.full(n, radix, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_CODES = _byte_codes()
_UP = _powers(_RADIX, SEGMENT_BYTES)
_DOWN = _powers(pow(_RADIX, -1, 1 << 64), SEGMENT_BYTES)


def text_groups(texts: Iterable[str | None], most_bytes: int = SEGMENT_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """UTF-8 texts in runs of about ``most_bytes``, each with the position of its first text; null is empty."""
    first, group, held = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode() if text else b""
        if group and held + len(data) > most_bytes:
            yield first, group
            first, group, held = i, [], 0
        group.append(data)
        held += len(data)
    if group:
        yield first, group


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of ``texts`` in order, and where each text's words begin (one entry more than texts)."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data]))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    text_starts = np.cumsum([1] + [len(t) + 1 for t in texts])
    bounds = np.searchsorted(starts, text_starts)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        # As many whole words as fit a segment; a longer word makes a segment of its own.
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + SEGMENT_BYTES, "right")))
        size = int(ends[to - 1] - base)
        up, down = (_UP, _DOWN) if size <= SEGMENT_BYTES else (_powers(_RADIX, size), _DOWN)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODES[data[base : base + size]] * up[:size], out=sums[1:])
        begin, end = starts[at:to] - base, ends[at:to] - base
        hashes[at:to] = (sums[end] - sums[begin]) * down[begin]
        at = to
    return mix(hashes), bounds


def combine(hashes: np.ndarray, offsets: Sequence[int], n: int) -> np.ndarray:
    """One hash for each of ``n`` positions from the words at the given offsets after it."""
    total = np.zeros(n, np.uint64)
    for offset in offsets:
        total += hashes[offset : offset + n] * np.uint64((2 * offset + 3) * _RADIX % (1 << 64))
        total ^= total >> np.uint64(29)
    return mix(total)


def shingle_sets(texts: Sequence[bytes], width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words gives its whole sequence as one run, a text
    without words an empty array.
    """
    words, bounds = word_hashes(texts)
    runs = combine(words, range(width), max(0, len(words) - width + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            found = np.sort(runs[a : b - width + 1].view(np.int64))  # faster here than np.unique
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            yield combine(words[a:b], range(b - a), 1).view(np.int64)
        else:
            yield np.empty(0, np.int64)
