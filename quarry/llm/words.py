"""Words of a text and their 64-bit hashes, computed on whole byte arrays.

Words are what stands between ASCII white space; A-Z counts as a-z.
"""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20)
BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
PLACE_CODES = _random.integers(1, 1 << 63, 1 << 16, dtype=np.uint64) | np.uint64(1)
BLANKS = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
START = np.uint64(0x5851F42D4C957F2D)


def mixed(value: np.ndarray, factor: int) -> np.ndarray:
    """Spread every input bit over the whole hash; ``factor`` is odd and picks the hash function."""
    value = (value ^ (value >> np.uint64(31))) * np.uint64(factor)
    return value ^ (value >> np.uint64(29))


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends, in bytes."""
    letter = ~BLANKS[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends) of the words of ``text``."""
    starts, ends = word_spans(text)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    data = np.frombuffer(text.lower(), np.uint8)[starts[0]:]
    place = np.arange(len(data)) - np.repeat(starts - starts[0], np.diff(starts, append=len(text)))
    codes = np.where(BLANKS[data], np.uint64(0), BYTE_CODES[data] * PLACE_CODES[place & 0xFFFF])
    return mixed(np.add.reduceat(codes, starts - starts[0]), 0x9E3779B97F4A7C15), starts, ends


def joined_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends, firsts) of the words of all ``texts``, looked at as one, which is faster for short ones.

    Text i has the words firsts[i] to firsts[i + 1]; starts and ends count from its own beginning.
    """
    hashes, starts, ends = word_hashes(b"\n".join(texts))
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    firsts = np.searchsorted(starts, begins)
    offset = np.repeat(begins[:-1], np.diff(firsts))
    return hashes, starts - offset, ends - offset, firsts


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, in order; of the whole sequence if it is shorter."""
    length = min(length, len(words))
    if not length:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - length + 1, length, np.uint64)
    for offset in range(length):
        total = mixed(total + words[offset:offset + len(total)], 0xD1342543DE82EF95)
    return total
