"""Word shingle sets of texts as sorted 64-bit hashes, computed on whole Arrow batches."""

from __future__ import annotations

import re

import numpy as np

SPACE = re.compile(rb"[\x20\x09-\x0d]")
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BLOCK = 1 << 18
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used on its own."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if _powers.get("size", 0) < size:
        up, down = np.full(size, _BASE), np.full(size, _BACK)
        up[0] = down[0] = 1
        _powers.update(size=size, up=np.cumprod(up), down=np.cumprod(down))
    return _powers["up"], _powers["down"]


def _block_hashes(block: bytes) -> np.ndarray:
    chars = np.frombuffer(block, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _IS_SPACE[chars], [True])).view(np.int8)))
    start, end = edges[::2], edges[1::2]
    up, down = _power_tables(max(_BLOCK * 2, len(chars)))
    total = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * up[: len(chars)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text: A-Z in lower case, words between ASCII white space.

    Long texts are cut at white space into blocks, so memory stays at a small
    multiple of the text itself.
    """
    text, parts, at = text.lower(), [], 0
    while at < len(text):
        gap = SPACE.search(text, at + _BLOCK) if at + _BLOCK < len(text) else None
        end = gap.start() if gap else len(text)
        parts.append(_block_hashes(text[at:end]))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct shingles of ``width`` words; a shorter text is one shingle, one without words has none."""
    words = word_hashes(text or b"")
    width = min(width, len(words))
    if not width:
        return words
    found = words[: len(words) - width + 1]
    for k in range(1, width):
        found = mix(found + _BASE) + words[k : len(words) - width + 1 + k]
    return np.unique(mix(found + np.uint64(width)))
