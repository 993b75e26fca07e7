"""Suffix arrays by two-stage sorting, for many short texts at once.

A suffix that is smaller than its successor is sorted directly. Each other
suffix is one symbol in front of a smaller suffix, so a scan over the buckets of
first symbols, in ascending order, puts it in place. Whole buckets are scanned
at a time.

Only the first ``depth`` symbols decide the order; that is all a search for
common strings of that length needs. If only some suffixes are wanted, the others
are left out, except those from which a wanted one is put in place.
"""

from __future__ import annotations

import numpy as np

#: Symbols packed into one sort key: seven of nine bits.
_PACKED = 7


def packed_symbols(text: np.ndarray) -> np.ndarray:
    """The next seven symbols from each position as one number; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(_PACKED, dtype=text.dtype)]).astype(np.int64)
    three = padded[:-2] << 18 | padded[1:-1] << 9 | padded[2:]
    n = len(text)
    return three[:n] << 36 | three[3 : n + 3] << 9 | padded[6 : n + 6]


def smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """For each position, whether its suffix is smaller than the next one. Zeros, which end texts, are not."""
    n = len(text)
    following = np.append(text[1:], 0)
    differs = np.where(text != following, np.arange(n), n - 1)
    at = np.minimum.accumulate(differs[::-1])[::-1]  # where the run of equal symbols ends
    return (text[at] < following[at]) & (text > 0)


def sort_directly(positions: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
    """``positions`` by the first ``depth`` symbols of their suffixes."""
    if not len(positions):
        return positions
    order = positions[np.argsort(keys[positions])]
    tied = np.arange(len(order))
    group = np.zeros(len(order), dtype=np.int64)
    for offset in range(_PACKED, depth + _PACKED, _PACKED):
        # Positions that share all symbols so far stand next to each other; only they are sorted on.
        at = np.minimum(order[tied] + offset - _PACKED, len(keys) - 1)
        new = np.append(True, (keys[at][1:] != keys[at][:-1]) | (group[1:] != group[:-1]))
        group = np.cumsum(new)
        alone = new & np.append(new[1:], True)
        tied, group = tied[~alone], group[~alone]
        if not len(tied) or offset >= depth:
            break
        at = np.minimum(order[tied] + offset, len(keys) - 1)
        ranked = np.lexsort((keys[at], group))
        order[tied] = order[tied][ranked]
    return order


def with_successors(wanted: np.ndarray, direct: np.ndarray) -> np.ndarray:
    """``wanted`` positions and, after each that isn't sorted directly, those up to one that is or to the last."""
    at = np.arange(len(wanted))
    latest = np.maximum.accumulate(np.where(wanted, at, -1))
    stop = np.maximum.accumulate(np.where(direct, at, -1))
    return latest > np.append(-1, stop[:-1])


def suffix_array(text: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Positions of ``text`` (symbols 1 to 256, with a 0 after each text) in order of their suffixes.

    With ``wanted``, a mask, those of all wanted suffixes and of some others.
    """
    if not len(text):
        return np.zeros(0, dtype=np.int64)
    keys = packed_symbols(text)
    direct = smaller_than_successor(text)
    taken = np.ones(len(text), dtype=bool) if wanted is None else with_successors(wanted, direct | (text == 0))
    n = int(np.count_nonzero(taken))
    counts = np.bincount(text[taken], minlength=258)
    ends = np.cumsum(counts)
    free = ends - counts  # next free place at the front of each bucket
    result = np.empty(n, dtype=np.int64)
    chosen = sort_directly(np.nonzero(direct & taken)[0], keys, depth)
    held = np.bincount(text[chosen], minlength=258)
    backs = ends - held
    places = np.repeat(backs - np.append(0, np.cumsum(held)[:-1]), held) + np.arange(len(chosen))
    result[places] = chosen
    zeros = np.nonzero((text == 0) & taken)[0]
    induced = taken & ~direct & (text > 0)
    result[: len(zeros)] = zeros

    def induce(scanned: np.ndarray, symbol: int) -> np.ndarray:
        """Places the predecessors of scanned suffixes; returns those that fall into the bucket being scanned."""
        before = scanned[scanned > 0] - 1
        before = before[induced[before]]
        first = text[before]
        ranked = np.argsort(first, kind="stable")
        before, first = before[ranked], first[ranked]
        many = np.bincount(first, minlength=258)
        starts = np.cumsum(many) - many
        result[free[first] + np.arange(len(first)) - starts[first]] = before
        free[:] += many
        return before[starts[symbol] : starts[symbol] + many[symbol]]

    induce(zeros, 0)
    for symbol in np.nonzero(counts[1:])[0] + 1:
        scanned = result[ends[symbol] - counts[symbol] : free[symbol]].copy()
        while len(scanned):
            scanned = induce(scanned, symbol)
        induce(result[backs[symbol] : ends[symbol]].copy(), symbol)
    return result


def common_prefix_reaches(order: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix in ``order`` but the first, whether it shares ``depth`` symbols with the one before."""
    same = np.ones(max(len(order) - 1, 0), dtype=bool)
    for offset in [*range(0, depth - _PACKED, _PACKED), depth - _PACKED]:
        here = keys[np.minimum(order + offset, len(keys) - 1)]
        same &= here[1:] == here[:-1]
    return same
