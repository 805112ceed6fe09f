"""Counts that tell prose from junk, for many texts at once."""

from __future__ import annotations

import numpy as np

from capspark.llm.textbytes import U64, Texts, mix

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_UPPER = np.zeros(256, np.int64)
_UPPER[65:91] = 1
_LETTER = _UPPER.copy()
_LETTER[97:123] = 1
_MARK = np.zeros(256, np.int64)
_MARK[list(b"!?#*$%&|<>=~^@")] = 1
_FIRST_BYTE = np.ones(256, np.int64)
_FIRST_BYTE[0x80:0xC0] = 0
_FOLD = U64(0x9FB21C651E98DF25)


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _seen(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs again anywhere, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again | before, before


def text_stats(texts: Texts) -> dict[str, np.ndarray]:
    """Per text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier one), ``n_repeat_words`` (words in runs of three words that occur twice or
    more), ``n_upper`` and ``n_letters`` (of A-Z and a-z), and ``n_marked`` (words that end in a mark other than ``.,;:``).
    """
    starts, ends, owner = texts.words
    n, bounds = len(texts), texts.offsets
    words = np.searchsorted(owner, np.arange(n + 1))
    inside = np.zeros(len(texts.data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8)

    # Lines end at a line feed or with their text.
    feeds = np.flatnonzero(texts.data == 10)
    line_starts = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], feeds + 1]))
    line_starts = line_starts[line_starts < len(texts.data)]
    line_ends = np.append(line_starts[1:], len(texts.data)) if len(line_starts) else line_starts
    line_ends = line_ends - (texts.data[line_ends - 1] == 10 if len(line_ends) else 0)
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_owner = np.searchsorted(bounds, line_starts, "right") - 1
    _, before = _seen(mix(texts.hashes(line_starts, line_ends) + line_owner.astype(U64) * _FOLD))

    hashes = texts.hashes(starts, ends)
    repeated = np.zeros(len(starts), bool)
    if len(starts) > 2:
        triple = mix(mix(hashes[:-2] * _FOLD + hashes[1:-1]) * _FOLD + hashes[2:])
        at = np.flatnonzero(owner[2:] == owner[:-2])
        twice = at[_seen(mix(triple[at] + owner[at].astype(U64) * _FOLD))[0]]
        for j in range(3):
            repeated[twice + j] = True
    return {
        "n_words": np.diff(words), "word_chars": _per_text(_FIRST_BYTE[texts.data] * inside, bounds),
        "n_symbols": _per_text(_SYMBOL[texts.data], bounds), "n_dup_lines": np.bincount(line_owner[before], minlength=n),
        "n_repeat_words": _per_text(repeated, words), "n_upper": _per_text(_UPPER[texts.data], bounds),
        "n_letters": _per_text(_LETTER[texts.data], bounds), "n_marked": _per_text(_MARK[texts.data[ends - 1]], words)}
