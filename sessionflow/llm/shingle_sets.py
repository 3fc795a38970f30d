"""Word shingles of a text as sorted sets of 64-bit hashes, computed with numpy."""

from __future__ import annotations

from functools import cache

import numpy as np

_SLICE = 1 << 20  # bytes of text hashed at once
_SPACES = b" \t\n\v\f\r"


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte (0 for white space); powers of an odd base and of its inverse."""
    values = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
    values[list(_SPACES)] = 0
    base = 0x9E3779B97F4A7C15
    with np.errstate(over="ignore"):
        powers, inverse = (
            np.concatenate([[np.uint64(1)], np.full(_SLICE, b, np.uint64)]).cumprod(dtype=np.uint64)
            for b in (base, pow(base, -1, 1 << 64))
        )
    return values, powers, inverse


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_words(part: bytes) -> np.ndarray:
    values, powers, inverse = _tables()
    of_byte = values[np.frombuffer(part, np.uint8)]
    inside = np.concatenate([[False], of_byte != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if len(part) > _SLICE:  # a single word, longer than a slice
        word = of_byte[starts[0] : ends[0]]
        pieces = [word[i : i + _SLICE] for i in range(0, len(word), _SLICE)]
        sums = np.array([np.sum(x * powers[: len(x)]) for x in pieces], np.uint64)
        return _mix(np.bitwise_xor.reduce(_mix(sums + np.arange(len(sums), dtype=np.uint64)), keepdims=True))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(of_byte * powers[: len(part)], dtype=np.uint64)])
    return _mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str, lower: bool = True) -> np.ndarray:
    """One hash per word between white space, with A-Z in lower case unless told otherwise."""
    raw = text.encode().lower() if lower else text.encode()
    if len(raw) <= _SLICE:
        return _hash_words(raw)
    found, at = [], 0
    while at < len(raw):
        end = min(len(raw), at + _SLICE)
        if end < len(raw):
            cut = max(raw.rfind(bytes([c]), at, end) for c in _SPACES)
            if cut < at:  # no white space in the slice: go on to the end of the word
                cut = min((i for c in _SPACES if (i := raw.find(bytes([c]), end)) >= 0), default=len(raw) - 1)
            end = cut + 1
        found.append(_hash_words(raw[at:end]))
        at = end
    return np.concatenate(found)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `words` words.

    A text of fewer words gives one hash, of all of them; without words, none.
    """
    hashes = word_hashes(text) if text else np.empty(0, np.uint64)
    if not len(hashes):
        return hashes
    run = min(words, len(hashes))
    total = np.full(len(hashes) - run + 1, np.uint64(run))
    for k in range(run):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k : len(hashes) - run + 1 + k]
    total = np.sort(_mix(total))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]
