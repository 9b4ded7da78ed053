"""Byte-level BPE with a segment tree over byte positions.

The tree holds the rank of the pair that starts at each live byte position and
finds the leftmost least one at its root.  A merge changes three leaves: the
merged pair, its right neighbour, which disappears, and the pair to the left.
Short pieces of equal padded size are merged together, one merge of each at a
time, as array operations; long ones have a tree of their own.
"""

from __future__ import annotations

import base64

import numpy as np
import regex

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.int64(1) << 62
_SHORT = 64


class Merger:
    """Ids of text pieces by the ranks of a vocabulary, given as lines of base64 bytes and rank."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.vocabulary = max(self.ranks.values()) + 1
        pairs = {}
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                a, b = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if a is not None and b is not None:
                    pairs[a * self.vocabulary + b] = rank
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.values = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.split = regex.compile(PATTERN)

    def _ranks_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair, or ``_NONE``; a negative b means that there is no right neighbour."""
        wanted = a * self.vocabulary + b
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((b >= 0) & (self.keys[at] == wanted), self.values[at], _NONE)

    def _merge_short(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        n = len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        inside = np.arange(width) < sizes[:, None]
        tokens = np.full((n, width + 1), -1, np.int64)
        tokens[:, :width][inside] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.broadcast_to(np.arange(1, width + 2), (n, width + 1)).copy()
        before = np.broadcast_to(np.arange(-1, width), (n, width + 1)).copy()
        leaf = lambda rank, place: np.where(rank < _NONE, rank * width + place, _NONE)
        levels = [leaf(self._ranks_of(tokens[:, :width], tokens[:, 1:]), np.arange(width))]
        while levels[-1].shape[1] > 1:
            levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))

        def update(rows: np.ndarray, places: np.ndarray, values: np.ndarray) -> None:
            levels[0][rows, places] = values
            for below, level in zip(levels, levels[1:]):
                places = places >> 1
                level[rows, places] = np.minimum(below[rows, 2 * places], below[rows, 2 * places + 1])

        rows = np.flatnonzero(levels[-1][:, 0] < _NONE)
        while len(rows):
            rank, place = np.divmod(levels[-1][rows, 0], width)
            gone = after[rows, place]
            right = after[rows, gone]
            tokens[rows, place], tokens[rows, gone] = rank, -1
            after[rows, place], before[rows, np.minimum(right, width)] = right, place
            update(rows, gone, np.full(len(rows), _NONE))
            update(rows, place, leaf(self._ranks_of(rank, tokens[rows, np.minimum(right, width)]), place))
            left = before[rows, place]
            has = left >= 0
            r, p = rows[has], left[has]
            update(r, p, leaf(self._ranks_of(tokens[r, p], rank[has]), p))
            rows = rows[levels[-1][rows, 0] < _NONE]
        live = tokens[:, :width] >= 0
        return np.split(tokens[:, :width][live].astype(np.uint32), np.cumsum(live.sum(1))[:-1])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        n, size = len(piece), 1 << (len(piece) - 1).bit_length()
        tokens = self.bytes[np.frombuffer(piece, np.uint8)]
        ranks = np.full(size, _NONE)
        ranks[: n - 1] = self._ranks_of(tokens[:-1], tokens[1:])
        levels = [np.where(ranks < _NONE, ranks * size + np.arange(size), _NONE)]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        tree = np.concatenate([np.zeros(1, np.int64), *levels[::-1]]).tolist()  # children of i: 2i and 2i + 1
        tokens, after, before, none, pairs = tokens.tolist(), list(range(1, n + 1)), list(range(-1, n)), int(_NONE), self.pairs

        def update(place: int) -> None:
            right = after[place]
            rank = pairs.get(tokens[place] * self.vocabulary + tokens[right]) if tokens[place] >= 0 and right < n else None
            node = size + place
            tree[node] = none if rank is None else rank * size + place
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < none:
            rank, place = divmod(tree[1], size)
            gone = after[place]
            tokens[place], tokens[gone] = rank, -1
            after[place] = after[gone]
            before[after[gone]] = place
            update(gone)
            update(place)
            if before[place] >= 0:
                update(before[place])
        return np.array([t for t in tokens if t >= 0], np.uint32)

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of each piece; a piece that is a token itself is that token."""
        out, waiting = [None] * len(pieces), {}
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                out[i] = np.array([rank], np.uint32)
            elif len(piece) > _SHORT:
                out[i] = self._merge_long(piece)
            else:
                waiting.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, places in waiting.items():
            for k in range(0, len(places), 20_000):
                some = places[k : k + 20_000]
                for i, ids in zip(some, self._merge_short([pieces[i] for i in some], width)):
                    out[i] = ids
        return out

    def encode_pieces(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text, merged within the matches of the split pattern."""
        matches = [[m.encode() for m in self.split.findall(t.decode())] for t in texts]
        distinct = list(dict.fromkeys(m for found in matches for m in found))
        ids = dict(zip(distinct, self.merge(distinct)))
        return [ids[found[0]] if len(found) == 1 else np.concatenate([ids[m] for m in found]) for found in matches]
