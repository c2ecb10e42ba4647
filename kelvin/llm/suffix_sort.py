"""Suffix sorting of a text by induction, in files, with common prefixes.

The suffixes that start a rise after a fall ("turning points") are ordered
first: the pieces between them get names by rank, and the much shorter text of
names is sorted by recursion, or in memory once it is short.  All other suffixes follow from those: taking
suffixes from a priority queue in order and putting each one's predecessor in
gives first the falling ones from below, then the rising ones from above.  The
queue is keyed by first character; within one it is first in, first out, so it
is an array of buckets, kept in a file and mapped into memory.  Beside each
suffix it carries how long a prefix it shares with the one before it.
"""

from __future__ import annotations

import tempfile

import numpy as np

CHUNK = 1 << 20  # queue entries handled at a time
IN_MEMORY = 1 << 23  # a text of names up to this length is sorted in memory


def on_disk(size: int, dtype: type) -> np.ndarray:
    """A zeroed array in an unnamed file, which goes when the array does."""
    with tempfile.TemporaryFile() as f:
        return np.memmap(f, dtype, "w+", shape=max(1, size))[:size]


class BucketQueue:
    """Suffixes by first character, in order of arrival, with prefix lengths.

    ``sizes[c]`` is how many will come for character c.  ``step`` is 1 if they
    come from the smallest up, -1 if from the largest down."""

    def __init__(self, sizes: np.ndarray, step: int):
        ends = np.cumsum(sizes)
        self.step, self.low, self.high = step, ends - sizes, ends
        self.next = self.low.copy() if step > 0 else ends - 1
        self.at, self.shared = on_disk(int(ends[-1]), np.int64), on_disk(int(ends[-1]), np.int32)

    def push(self, chars: np.ndarray, at: np.ndarray, shared: np.ndarray) -> None:
        order = np.argsort(chars, kind="stable")
        c = chars[order]
        first = np.flatnonzero(np.append(True, c[1:] != c[:-1]))
        counts = np.diff(np.append(first, len(c)))
        slots = self.next[c] + self.step * (np.arange(len(c)) - np.repeat(first, counts))
        self.at[slots], self.shared[slots] = at[order], shared[order]
        self.next[c[first]] += self.step * counts


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one."""
    n = len(text)
    change = np.append(text[1:] != text[:-1], True)
    at = np.where(change, np.arange(n), n)
    at = np.minimum.accumulate(at[::-1])[::-1]
    up = np.append(text[:-1] < text[1:], True)  # the end is the smallest character
    return up[at]


def _induce(text: np.ndarray, rising: np.ndarray, turns: np.ndarray, shared: np.ndarray | None, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, from the turning points in order.  ``shared``
    holds the prefix each turning point shares with the one before it; without
    it no prefixes are carried."""
    size = int(text.max()) + 1
    falls = BucketQueue(np.bincount(text[~rising], minlength=size), 1)
    rises = BucketQueue(np.bincount(text[rising], minlength=size), -1)
    turn_ends = np.cumsum(np.bincount(text[turns], minlength=size))
    turn_starts = np.append(0, turn_ends[:-1])
    carry = shared is not None

    def common(a: int, b: int) -> int:
        k = min(cap, len(text) - max(a, b))
        differ = np.flatnonzero(text[a : a + k] != text[b : b + k])
        return int(differ[0]) if len(differ) else k

    class Scan:
        """Suffixes in the order taken, and what reaches from one to the next."""

        def __init__(self, queue: BucketQueue, want_rising: bool):
            self.queue, self.rising, self.count, self.previous = queue, want_rising, 0, -1
            self.since = np.full(size, -1, np.int32)  # least shared prefix since a character's last arrival

        def take(self, at: np.ndarray, shared: np.ndarray) -> None:
            """``shared``: with the suffix taken before each."""
            for i in range(0, len(at), CHUNK):
                self._take(np.asarray(at[i : i + CHUNK]), np.asarray(shared[i : i + CHUNK]))

        def _take(self, at: np.ndarray, shared: np.ndarray) -> None:
            before = at - 1
            good = np.flatnonzero((at > 0) & (rising[before] == self.rising))
            chars = text[before[good]]
            if not carry:
                if len(good):
                    self.queue.push(chars, before[good], np.zeros(len(good), np.int32))
                return
            reach = np.zeros(len(good), np.int32)
            if len(good):
                order = np.argsort(chars, kind="stable")
                c, g = chars[order], good[order]
                first = np.append(True, c[1:] != c[:-1])
                start = np.where(first, 0, np.append(0, g[:-1]) + 1)
                padded = np.append(shared, cap)  # reduceat needs an end for each start
                least = np.minimum.reduceat(padded, np.stack([start, g + 1], 1).ravel())[::2]
                least = np.where(first, np.minimum(least, self.since[c]), least)
                reach[order] = np.minimum(least + 1, cap)
                last = np.append(first[1:], True)
            whole = shared.min()
            tail = np.minimum(self.since, whole)
            if len(good):
                rest = np.minimum.accumulate(padded[::-1])[::-1]
                tail[c[last]] = rest[g[last] + 1]
                self.queue.push(chars, before[good], reach)
            self.since = tail

    up = Scan(falls, False)
    end = len(text) - 1
    for c in np.flatnonzero(np.bincount(text, minlength=size)):
        done = falls.low[c]
        while done < falls.next[c]:
            stop = int(falls.next[c])
            up.take(falls.at[done:stop], falls.shared[done:stop])
            done = stop
        if turn_ends[c] > turn_starts[c]:
            at = turns[turn_starts[c] : turn_ends[c]]
            s = np.zeros(len(at), np.int32) if not carry else shared[turn_starts[c] : turn_ends[c]].copy()
            if carry and done > falls.low[c]:
                s[0] = common(int(falls.at[done - 1]), int(at[0]))
            up.take(at, s)

    down = Scan(rises, True)
    out_at, out_shared = on_disk(len(text), np.int64), on_disk(len(text), np.int32)
    stop = len(text)
    # The last suffix has no successor to follow from.
    rises.push(text[end:], np.array([end]), np.zeros(1, np.int32))
    for c in np.flatnonzero(np.bincount(text, minlength=size))[::-1]:
        done = int(rises.high[c]) - 1
        while done > rises.next[c]:
            low = int(rises.next[c])
            down.take(rises.at[low + 1 : done + 1][::-1], rises.shared[low + 1 : done + 1][::-1])
            done = low
        r, f = slice(int(rises.low[c]), int(rises.high[c])), slice(int(falls.low[c]), int(falls.high[c]))
        n_r, n_f = r.stop - r.start, f.stop - f.start
        joint = common(int(falls.at[f.stop - 1]), int(rises.at[r.start])) if carry and n_r and n_f else 0
        if n_f:
            # Read downwards, each fall's prefix is the one shared with the fall above it.
            s = np.append(falls.shared[f][1:], joint)[::-1]
            down.take(falls.at[f][::-1], s)
        start = stop - n_r - n_f
        out_at[start : start + n_f], out_at[start + n_f : stop] = falls.at[f], rises.at[r]
        if carry:
            out_shared[start : start + n_f] = falls.shared[f]
            if n_f:
                out_shared[start] = 0
            if n_r:
                # Rises came from above: what they hold is shared with the next one.
                out_shared[start + n_f] = joint
                out_shared[start + n_f + 1 : stop] = rises.shared[r][:-1]
        stop = start
    return out_at, out_shared


def _equal_pieces(text: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether text[a:a+size] equals text[b:b+size], pair by pair."""
    same, k = np.ones(len(a), bool), 0
    todo = np.arange(len(a))
    while len(todo):
        ok = text[a[todo] + k] == text[b[todo] + k]
        same[todo[~ok]] = False
        k += 1
        todo = todo[ok & (sizes[todo] > k)]
    return same


def _shared_prefixes(text: np.ndarray, order: np.ndarray, cap: int) -> np.ndarray:
    """How long a prefix each suffix shares with the one before it, up to cap.

    Compares a few characters at once, packed into one number, as long as they
    are equal, then one by one."""
    out = np.zeros(len(order), np.int32)
    bits = max(1, int(text.max()).bit_length())
    width = max(1, 62 // bits)
    padded = np.append(text, np.zeros(width, text.dtype)).astype(np.int64)
    packed = np.zeros(len(text), np.int64)
    for k in range(width):
        packed = (packed << bits) | padded[k : k + len(text)]
    for values, step in ((packed, width), (text, 1)):
        todo = np.arange(1, len(order))
        while len(todo):
            k = out[todo]
            a, b = order[todo - 1] + k, order[todo] + k
            ok = (np.maximum(a, b) + step <= len(text)) & (k < cap)
            todo, a, b = todo[ok], a[ok], b[ok]
            todo = todo[values[a] == values[b]]
            out[todo] += step
    return np.minimum(out, cap)


def _sort_by_doubling(names: np.ndarray, cap: int = 0) -> np.ndarray:
    """Suffix order of a text in memory: ranks by 1, 2, 4, ... characters, until all
    differ or, unless 0, at least ``cap`` characters are compared.

    A rank is the place of the first suffix that has it, from 1.  Only suffixes that
    share theirs are sorted again."""
    n, reach = len(names), 1
    order, todo = np.arange(n), np.arange(n)
    rank, key = np.zeros(n + 1, np.int64), names
    while True:
        by_key = np.argsort(key)
        at, key = order[todo][by_key], key[by_key]
        order[todo] = at
        first = np.append(True, key[1:] != key[:-1])
        rank[at] = todo[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))] + 1
        todo = todo[~(first & np.append(first[1:], True))]
        if not len(todo) or (cap and reach >= cap):
            return order
        at = order[todo]
        key = rank[at] * (n + 1) + rank[np.minimum(at + reach, n)]
        reach *= 2


def _turning_points(text: np.ndarray, rising: np.ndarray) -> np.ndarray:
    """Turning points in the order of their suffixes."""
    at = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(at) < 2:
        return at
    rough, _ = _induce(text, rising, at[np.argsort(text[at], kind="stable")], None, 0)
    turn = np.zeros(len(text), bool)
    turn[at] = True
    rough = np.asarray(rough)[turn[rough]]
    # Pieces reach to the next turning point, that one included.
    size = np.zeros(len(text), np.int64)
    size[at] = np.append(np.diff(at), len(text) - 1 - at[-1]) + 1
    s = size[rough]
    same = s[1:] == s[:-1]
    pairs = np.flatnonzero(same)
    same[pairs] = _equal_pieces(text, rough[pairs], rough[pairs + 1], s[pairs])
    name = np.zeros(len(text), np.int64)
    name[rough] = np.append(0, np.cumsum(~same)) + 1
    names = name[at]
    if names.max() == len(at):
        return rough
    if len(names) > IN_MEMORY:
        order, _ = sort_suffixes(np.append(names, 0), 0)
        return at[order[1:]]
    return at[_sort_by_doubling(names)]


def sort_suffixes(text: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in order, and the length of the prefix each
    shares with the one before it, counted up to ``cap`` (0: not counted).

    ``text`` holds non-negative integers and ends with a 0 found nowhere else."""
    rising = _rising(text)
    turns = _turning_points(text, rising)
    return _induce(text, rising, turns, _shared_prefixes(text, turns, cap) if cap else None, cap)


def sort_word_suffixes(text: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``sort_suffixes``, for a text of numbered words.  It has nearly as many
    characters as places, so buckets by character don't pay; it is sorted in memory, by
    the first ``cap`` words at least."""
    order = _sort_by_doubling(text, cap)
    return order, _shared_prefixes(text, order, cap)
