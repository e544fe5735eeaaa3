"""Suffix arrays by induced sorting, worked out a bucket at a time with numpy."""

from __future__ import annotations

import numpy as np


def _smaller_types(text: np.ndarray) -> np.ndarray:
    """Flags suffixes smaller than the one after them. The text ends with its only smallest symbol."""
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    rises = np.append(text[change[:-1]] < text[change[:-1] + 1], True)
    return np.repeat(rises, np.diff(change, prepend=-1))


def _put(array: np.ndarray, places: np.ndarray, suffixes: np.ndarray, text: np.ndarray, step: int) -> None:
    """Appends suffixes, in order, to the buckets of their first symbols; buckets grow by ``step``."""
    symbols = text[suffixes]
    order = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols, minlength=len(places))
    nth = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    array[places[symbols[order]] + step * nth] = suffixes[order]
    places += step * counts


def _induce(text: np.ndarray, smaller: np.ndarray, sorted_lms: np.ndarray) -> np.ndarray:
    """The suffix array that follows from the order of the leftmost smaller suffixes."""
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    array = np.full(len(text), -1, np.int64)
    tails = ends - 1
    _put(array, tails, sorted_lms[::-1], text, -1)
    heads = starts.copy()
    for symbol in range(len(sizes)):  # larger suffixes, from the left
        done = starts[symbol]
        while done < heads[symbol]:
            before, done = array[done : heads[symbol]] - 1, heads[symbol]
            before = before[before >= 0]
            _put(array, heads, before[~smaller[before]], text, 1)
        before = array[tails[symbol] + 1 : ends[symbol]] - 1
        before = before[before >= 0]
        _put(array, heads, before[~smaller[before]], text, 1)
    tails = ends - 1
    for symbol in reversed(range(len(sizes))):  # smaller suffixes, from the right
        done = ends[symbol] - 1
        while done > tails[symbol]:
            before, done = array[tails[symbol] + 1 : done + 1][::-1] - 1, tails[symbol]
            before = before[before >= 0]
            _put(array, tails, before[smaller[before]], text, -1)
        before = array[starts[symbol] : heads[symbol]][::-1] - 1
        before = before[before >= 0]
        _put(array, tails, before[smaller[before]], text, -1)
    return array


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def _names(text: np.ndarray, lms: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks of the leftmost smaller substrings, equal ones alike; ``order`` sorts them."""
    lengths = np.append(np.diff(lms), 1)[order] + 1
    at = lms[order]
    same = lengths[1:] == lengths[:-1]
    live = np.flatnonzero(same)
    offset = 0
    while len(live):
        live = live[lengths[live] > offset]
        equal = text[np.minimum(at[live] + offset, len(text) - 1)] == text[np.minimum(at[live + 1] + offset, len(text) - 1)]
        same[live[~equal]] = False
        live, offset = live[equal], offset + 1
    names = np.empty(len(lms), np.int64)
    names[order] = np.concatenate([[0], np.cumsum(~same)])
    return names


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (non-negative integers below 65,535) in order.

    Sorting the leftmost smaller substrings is a smaller problem of the same kind. Its symbols are many, so
    it is solved by doubling ranks instead of bucket by bucket."""
    text = np.append(text.astype(np.uint16) + np.uint16(1), np.uint16(0))  # 16 bits are sorted by counting
    smaller = _smaller_types(text)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    first = _induce(text, smaller, lms)
    is_lms = np.zeros(len(text), bool)
    is_lms[lms] = True
    number = np.cumsum(is_lms) - 1
    names = _names(text, lms, number[first[is_lms[first]]])
    width = 1
    while len(names) and names.max() + 1 < len(names):
        after = np.append(names[width:], np.full(min(width, len(names)), -1)) + 1
        names, width = _ranks(names * (len(names) + 1) + after), 2 * width
    return _induce(text, smaller, lms[np.argsort(names)])[1:]


def permuted_common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each place of ``text`` (bytes), how much its suffix shares with the one before it in order.

    Where the symbols before two neighbours are equal too, the place shares one symbol less than the place
    before it; only the others are compared."""
    n = len(text)
    before = np.full(n, n)  # nothing is shared with the end of the text
    before[suffixes[1:]] = suffixes[:-1]
    same = np.zeros(n, bool)
    same[1:] = (text[:-1] == text[np.minimum(before[1:], n) - 1]) & (before[1:] > 0) & (before[1:] < n)
    at = np.flatnonzero(~same)
    room = n - np.maximum(at, before[at])
    eight = np.ndarray(n + 1, "<u8", np.concatenate([text.astype(np.uint8), np.zeros(8, np.uint8)]), strides=(1,))
    shared, live = np.zeros(len(at), np.int64), np.flatnonzero(room > 0)
    while len(live):
        far = shared[live]
        differ = eight[at[live] + far] ^ eight[before[at[live]] + far]
        lowest = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, (np.log2(np.maximum(lowest, 1).astype(np.float64)) // 8).astype(np.int64))
        shared[live] = np.minimum(far + equal, room[live])
        live = live[(differ == 0) & (shared[live] < room[live])]
    nth = np.cumsum(~same) - 1
    return shared[nth] - (np.arange(n) - at[nth])
