"""Words of whole text columns as 64-bit hashes, straight from Arrow buffers.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.  Hashing works on the
UTF-8 bytes with numpy, so no Python object is made per word.  Two words get
one hash with a chance of about 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_WINDOW = 1 << 20  # bytes hashed at a time
_PART = 4 << 20  # bytes of text worked on at a time


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256)
LOWER[ord("A"):ord("Z") + 1] += 32
_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))[LOWER]


def _powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = {"up": _powers(_FACTOR, _WINDOW), "down": _powers(_INVERSE, _WINDOW)}


def _grow_powers(length: int) -> None:
    if len(_POWERS["up"]) < length:
        _POWERS.update(up=_powers(_FACTOR, length), down=_powers(_INVERSE, length))


def hash_spans(letters: np.ndarray, size: int) -> np.ndarray:
    """The hashes of all stretches of ``size`` bytes in texts of one length, by text and first byte."""
    length = letters.shape[1]
    sums = np.zeros((len(letters), length + 1), np.uint64)
    np.cumsum(_VALUE[letters] * _POWERS["up"][:length], axis=1, out=sums[:, 1:])
    return mix((sums[:, size:] - sums[:, :length + 1 - size]) * _POWERS["down"][:length + 1 - size])


@dataclass(frozen=True)
class Words:
    """The words of some rows: hashes, byte ranges in ``data``, and where each row begins.

    Row ``i`` has the words ``first[i]`` to ``first[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string array; nulls count as empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1]
    return bounds.astype(np.int64), np.frombuffer(data or b"", np.uint8)


def hash_words(texts: pa.Array) -> Words:
    """The words of a string array, in order."""
    offsets, data = text_buffers(texts)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at, end, window = int(offsets[0]), int(offsets[-1]), _WINDOW
    while at < end:
        stop = min(at + window, end)
        part = data[at:stop]
        space = _SPACE[part]
        # Where a row begins, a word ends even without white space.
        begins = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, stop)] - at
        first = ~space
        first[1:] &= space[:-1]
        first[begins] = ~space[begins]
        last = ~space
        last[:-1] &= space[1:]
        last[begins - 1] = ~space[begins - 1]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        if stop < end and len(e) and e[-1] == len(part):  # the last word may go on
            if s[-1] == 0:
                window *= 2
                continue
            stop = at + int(s[-1])
            s, e = s[:-1], e[:-1]
        _grow_powers(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUE[part] * _POWERS["up"][:len(part)], out=sums[1:])
        found.append((mix((sums[e] - sums[s]) * _POWERS["down"][s]), s + at, e + at))
        at, window = stop, _WINDOW
    if not found:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64), data)
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def text_parts(texts: pa.Array, size: int = _PART) -> list[tuple[int, int]]:
    """Row ranges of a string array that hold about ``size`` bytes each, one row at least."""
    offsets, _ = text_buffers(texts)
    parts, at = [], 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        parts.append((at, stop))
        at = stop
    return parts
