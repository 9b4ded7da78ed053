"""Weighted string similarity for merchant-name screening.

Scores lie in [0, 100].  The base score is the indel similarity
``200 * LCS(a, b) / (len a + len b)``; the weighted score also considers
token-sorted and token-set comparisons and, for strings of very different
length, the best-aligned substring, each discounted as in the common
"WRatio" heuristic.  LCS uses the bit-parallel algorithm of Allison and
Dix (1986): one big-integer update per character.

:class:`Matcher` finds the best entries of a list for a name through an
inverted index of character pairs, which bounds every entry's score from above.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

import re
from collections import Counter, defaultdict

import numpy as np

_NON_WORD = re.compile(r"\W+")
UNBASE_SCALE = 0.95
_SLACK = 1e-9  # equal scores may differ in their last bits when they are computed in another order


def normalise(text: str | None) -> str:
    """ASCII letters and digits (and ``_``), lower case, other runs as single spaces."""
    if not text:
        return ""
    ascii_only = text.encode("ascii", "ignore").decode("ascii")
    return _NON_WORD.sub(" ", ascii_only).lower().strip()


def _masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, ch in enumerate(pattern):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    return masks


def _lcs_with(masks: dict[str, int], m: int, text: str) -> int:
    if m == 0 or not text:
        return 0
    full = (1 << m) - 1
    v = full
    for ch in text:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return m - bin(v).count("1")


def lcs_length(a: str, b: str) -> int:
    return _lcs_with(_masks(a), len(a), b)


def ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    if total == 0:
        return 100.0
    return 200.0 * lcs_length(a, b) / total


def partial_ratio(a: str, b: str) -> float:
    """Best ratio of the shorter string against every same-length window of the longer one.

    Windows running off either end of the longer string are included.
    """
    short, long_ = (a, b) if len(a) <= len(b) else (b, a)
    m = len(short)
    if m == 0:
        return 0.0
    masks, chars = _masks(short), set(short)
    best = 0.0
    for start in range(-(m - 1), len(long_)):
        lo, hi = max(0, start), min(len(long_), start + m)
        window = long_[lo:hi]
        if window[0] not in chars and window[-1] not in chars:
            continue
        score = 200.0 * _lcs_with(masks, m, window) / (m + len(window))
        if score > best:
            best = score
            if best >= 100.0:
                break
    return best


def _sorted_tokens(tokens) -> str:
    return " ".join(sorted(tokens))


def token_sort_ratio(a: str, b: str) -> float:
    return ratio(_sorted_tokens(a.split()), _sorted_tokens(b.split()))


def token_set_ratio(a: str, b: str) -> float:
    ta, tb = set(a.split()), set(b.split())
    if not ta or not tb:
        return 0.0
    common, only_a, only_b = ta & tb, ta - tb, tb - ta
    if common and (not only_a or not only_b):
        return 100.0
    diff_a, diff_b = _sorted_tokens(only_a), _sorted_tokens(only_b)
    best = ratio(diff_a, diff_b) if (diff_a or diff_b) else 0.0
    if not common:
        return best
    sect = len(_sorted_tokens(common))
    for diff in (diff_a, diff_b):
        dist = 1 + len(diff)
        best = max(best, 100.0 - 100.0 * dist / (2 * sect + 1 + len(diff)))
    return best


def partial_token_ratio(a: str, b: str) -> float:
    ta, tb = set(a.split()), set(b.split())
    if not ta or not tb:
        return 0.0
    if ta & tb:
        return 100.0
    return partial_ratio(_sorted_tokens(ta), _sorted_tokens(tb))


def weighted_ratio(a: str, b: str) -> float:
    """The weighted similarity of two already normalised strings."""
    if not a or not b:
        return 0.0
    la, lb = len(a), len(b)
    len_ratio = max(la, lb) / min(la, lb)
    best = ratio(a, b)
    if len_ratio < 1.5:
        return max(best, max(token_sort_ratio(a, b), token_set_ratio(a, b)) * UNBASE_SCALE)
    partial_scale = 0.9 if len_ratio < 8.0 else 0.6
    best = max(best, partial_ratio(a, b) * partial_scale)
    return max(best, partial_token_ratio(a, b) * UNBASE_SCALE * partial_scale)


def _pairs(tokens: list[str]) -> list[tuple[str, int]]:
    """Neighbouring characters of all words and the blanks around them, each with its occurrence number."""
    counts = Counter(w[i : i + 2] for token in tokens for w in (f" {token} ",) for i in range(len(w) - 1))
    return [(pair, n) for pair, times in counts.items() for n in range(times)]


class _Postings:
    """Entry numbers by key, with a weight per key."""

    def __init__(self):
        self.lists: dict = defaultdict(list)

    def close(self) -> None:
        self.lists = {k: np.array(v, np.int32) for k, v in self.lists.items()}

    def sums(self, keys: list, weights: list[float] | None, n: int) -> np.ndarray:
        """Per entry, the number (or total weight) of ``keys`` that it holds."""
        found = [(self.lists[k], 1.0 if weights is None else weights[i]) for i, k in enumerate(keys) if k in self.lists]
        if not found:
            return np.zeros(n)
        weight = None if weights is None else np.repeat([w for _, w in found], [len(p) for p, _ in found])
        return np.bincount(np.concatenate([p for p, _ in found]), weight, n).astype(float)


def _most(shared: np.ndarray, a: np.ndarray | float, b: np.ndarray | float) -> np.ndarray:
    """The highest ratio of two strings of lengths ``a`` and ``b`` with ``shared`` character pairs in common.

    Characters of a common subsequence that are no shared pair need a gap
    between them, in one string or the other, so it has (a + b + shared + 1) / 3
    characters at most.
    """
    total = np.maximum(a + b, 1)
    return np.minimum(200.0 * np.minimum(a, b), 200.0 / 3.0 * (total + shared + 1)) / total


def _most_partial(shared: np.ndarray, short: np.ndarray | float) -> np.ndarray:
    """The same for the shorter string, of length ``short``, and any window of the longer one."""
    return np.minimum(100.0, 200.0 * (short + shared + 1) / (3.0 * short + shared + 1))


class Matcher:
    """Finds the most similar entries of a fixed list for a name, as :func:`weighted_ratio` scores them.

    The index holds, for each character pair and each word, the entries with
    it.  One count per entry of what it shares with the name bounds all scores
    at once.  Entries are then compared in the order of their bounds, until no
    other can still be among the best.
    """

    def __init__(self, candidates: list[str]):
        self.entries, self.pairs, self.words = [], _Postings(), _Postings()
        for i, orig in enumerate(sorted(candidates)):  # smaller numbers win ties
            norm = normalise(orig)
            tokens = set(norm.split())
            every, once = _sorted_tokens(norm.split()), _sorted_tokens(tokens)
            self.entries.append((orig, norm, tokens, every, once, _masks(norm), _masks(every), _masks(once)))
            for pair in _pairs(norm.split()):
                self.pairs.lists[pair].append(i)
            for token in tokens:
                self.words.lists[token].append(i)
        self.pairs.close()
        self.words.close()
        self.lengths = np.array([len(e[1]) for e in self.entries], float)
        self.once = np.array([len(e[4]) for e in self.entries], float)

    def bounds(self, key: str) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of every entry's score for a normalised name; equal where that is the score."""
        n, tokens = len(self.entries), sorted(set(key.split()))
        if not key:
            return np.zeros(n), np.zeros(n)
        length, once = float(len(key)), float(len(" ".join(tokens)))
        shared = self.pairs.sums(_pairs(key.split()), None, n)
        common = self.words.sums(tokens, None, n)
        held = self.words.sums(tokens, [len(t) + 1.0 for t in tokens], n) - 1  # length of the common words, joined
        apart, own = self.once - held - 1, once - held - 1  # and of each side's other words; -1 for none
        whole = _most(shared, length, self.lengths)
        least_apart = np.minimum(apart, own)
        joined = np.maximum(_most(shared, np.maximum(apart, 0), np.maximum(own, 0)), 100 - 100 * (1 + least_apart) / np.maximum(2 * held + 1 + least_apart, 1))
        words = np.where(common > 0, np.where(least_apart < 0, 100.0, joined), _most(shared, once, self.once))
        longer = np.maximum(self.lengths, length) / np.maximum(np.minimum(self.lengths, length), 1)
        scale = np.where(longer < 8.0, 0.9, 0.6)
        lower = np.where((longer >= 1.5) & (common > 0), 100.0 * UNBASE_SCALE * scale, 0.0)
        windows = np.where(common > 0, 0.0, _most_partial(shared, np.minimum(self.once, once)) * UNBASE_SCALE)
        partial = np.maximum(_most_partial(shared, np.minimum(self.lengths, length)), windows) * scale
        upper = np.maximum(whole, np.where(longer < 1.5, words * UNBASE_SCALE, partial)) + _SLACK
        upper = np.where(upper <= lower + 2 * _SLACK, lower, np.maximum(upper, lower))
        lower, upper = np.where(self.lengths > 0, lower, 0.0), np.where(self.lengths > 0, upper, 0.0)
        return lower, upper

    def _refined(self, key: str, ktokens: set, kevery: str, konce: str, entry) -> tuple[float, float]:
        """(lower, upper) bounds of one pair's score from common subsequences; equal when the score is exact."""
        orig, norm, tokens, every, once, masks, emasks, omasks = entry
        lk, ln = len(key), len(norm)
        lcs = _lcs_with(masks, ln, key)
        base = 200.0 * lcs / (lk + ln)
        common = bool(ktokens & tokens)
        len_ratio = max(lk, ln) / min(lk, ln)
        if len_ratio < 1.5:
            token = 200.0 * _lcs_with(emasks, len(every), kevery) / (len(every) + len(kevery))
            if common or every != once or kevery != konce:
                token = max(token, token_set_ratio(key, norm))
            exact = max(base, token * UNBASE_SCALE)
            return exact, exact
        scale = 0.9 if len_ratio < 8.0 else 0.6
        lower = max(base, 100.0 * UNBASE_SCALE * scale) if common else base
        upper = max(lower, scale * 200.0 * lcs / (min(lk, ln) + lcs) if lcs else 0.0)
        shared = 0 if common else _lcs_with(omasks, len(once), konce)
        if shared:
            upper = max(upper, UNBASE_SCALE * scale * 200.0 * shared / (min(len(once), len(konce)) + shared))
        return lower, upper

    def top(self, name: str, k: int) -> list[tuple[str, float]]:
        """The ``k`` best ``(candidate, score)``, highest first, ties by candidate text."""
        key = normalise(name)
        lower, upper = self.bounds(key)
        known = np.flatnonzero(lower == upper)
        if len(known) > k:
            known = known[np.lexsort((known, -lower[known]))[:k]]
        kept = sorted((-float(lower[i]), int(i)) for i in known)
        ktokens = set(key.split())
        kevery, konce = _sorted_tokens(key.split()), _sorted_tokens(ktokens)
        waiting = []

        def least() -> float:
            return -kept[-1][0] if len(kept) == k else -1.0

        def keep(i: int, score: float) -> None:
            kept.append((-score, i))
            kept.sort()
            del kept[k:]

        pending = np.flatnonzero((lower < upper) & (upper >= least()))
        for i in pending[np.argsort(-upper[pending], kind="stable")].tolist():
            if upper[i] < least():
                break
            low, high = self._refined(key, ktokens, kevery, konce, self.entries[i])
            if low == high:
                keep(i, low)
            elif high + _SLACK >= least():
                waiting.append((-high - _SLACK, i))
        for high, i in sorted(waiting):  # comparing windows costs most, so it comes last
            if -high < least():
                break
            keep(i, weighted_ratio(key, self.entries[i][1]))
        return [(self.entries[i][0], -score) for score, i in kept]


def rank_candidates(name: str, candidates: list[tuple[str, str]], k: int) -> list[tuple[str, float]]:
    """Top ``k`` ``(candidate, score)`` by score, ties by candidate text, scoring every candidate in full."""
    key = normalise(name)
    scored = [(orig, weighted_ratio(key, norm)) for orig, norm in candidates]
    scored.sort(key=lambda p: (-p[1], p[0]))
    return scored[:k]


# Tasks receive these helpers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
