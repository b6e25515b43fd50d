"""An FM-index over sequences of words, searched with many queries at a time."""

from __future__ import annotations

import numpy as np

SORTED_WORDS = 64  # suffixes are sorted by this many words, so matches end one short of it


class BitRank:
    """A packed bit vector that counts the ones before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=bool)
        padded[: len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view("<u8")
        ones = np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)
        self.before = np.concatenate([[0], ones[:-1]]).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)


class WaveletTree:
    """Counts any symbol before any position, one packed bit vector per bit of a symbol."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for shift in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, BitRank(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        every = np.arange(alphabet)
        self.first = self._descend(every, np.zeros(alphabet, dtype=np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def count(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        return self._descend(symbol, before) - self.first[symbol]


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix starts in the order of their first ``SORTED_WORDS`` symbols."""
    rank, step = text.astype(np.int64), 1
    while True:
        following = np.zeros_like(rank)
        following[:-step] = rank[step:] + 1
        key = rank * (len(text) + 2) + following
        order = np.argsort(key, kind="stable")
        step *= 2
        if step >= SORTED_WORDS or step >= len(text):
            return order
        ordered = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])


class WordIndex:
    """Passages, each with the number of its document, joined with separators."""

    def __init__(self, passages: list[np.ndarray], owners: np.ndarray):
        sizes = np.array([len(p) for p in passages])
        self.begins = np.cumsum(sizes + 1) - sizes
        self.ends = self.begins + sizes
        self.owners = owners
        _, words = np.unique(np.concatenate(passages), return_inverse=True)
        self.text = np.zeros(int(self.ends[-1]) + 1, dtype=np.int64)
        inside = np.ones(len(self.text), dtype=bool)
        inside[self.begins - 1] = inside[-1] = False
        self.text[inside] = words + 1
        alphabet = int(self.text.max()) + 1
        order = _sorted_suffixes(self.text)
        self.tree = WaveletTree(self.text[order - 1], alphabet)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(self.text, minlength=alphabet))])
        owner = np.full(len(self.text), np.iinfo(np.int64).max)
        owner[inside] = np.repeat(owners, sizes)
        self.lowest = [owner[order]]  # [k][i]: the lowest owner of 2**k rows from i on
        while (half := 1 << (len(self.lowest) - 1)) * 2 <= len(order):
            last = self.lowest[-1]
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def _has_lower_owner(self, low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
        found = low < high
        power = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(power[found]):
            rows = np.flatnonzero(found & (power == k))
            least = np.minimum(self.lowest[k][low[rows]], self.lowest[k][high[rows] - (1 << int(k))])
            found[rows] = least < than[rows]
        return found

    def earlier_matches(self, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches of at least ``threshold`` words that a passage shares with a lower
        owner's: passage numbers, first words and ends.  Together they cover all such words.

        Each passage is read backwards from an end for as long as a lower owner has the
        words read.  If that stops before word ``p``, what is left to find starts at
        ``p`` or before, so it ends at ``p + threshold`` or before.
        """
        found = []
        who = np.flatnonzero(self.ends - self.begins >= threshold)
        end = self.ends[who]
        at, low, high = end - 1, np.zeros(len(who), dtype=np.int64), np.full(len(who), len(self.text))
        while len(who):
            word = self.text[at]
            next_low = self.smaller[word] + self.tree.count(word, low)
            next_high = self.smaller[word] + self.tree.count(word, high)
            begin = self.begins[who]
            more = self._has_lower_owner(next_low, next_high, self.owners[who]) & (end - at < SORTED_WORDS)
            low, high, at = np.where(more, next_low, low), np.where(more, next_high, high), at - more
            whole = at < begin
            stopped = ~more | whole
            hit = stopped & (end - at - 1 >= threshold)
            found.append((who[hit], at[hit] + 1 - begin[hit], end[hit] - begin[hit]))
            end = np.where(stopped, np.minimum(end - 1, at + threshold), end)
            at = np.where(stopped, end - 1, at)
            low, high = np.where(stopped, 0, low), np.where(stopped, len(self.text), high)
            left = ~whole & (end - begin >= threshold)
            who, end, at, low, high = who[left], end[left], at[left], low[left], high[left]
        if not found:
            return (np.zeros(0, dtype=np.int64),) * 3
        return tuple(np.concatenate(part) for part in zip(*found))
