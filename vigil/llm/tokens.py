"""Token ids of whole Arrow batches of texts, encoding each distinct piece of text once per worker.

The split pattern of these byte-level vocabularies never joins the character
before a blank with that blank, nor a letter or digit with the punctuation
after it.  A text can therefore be cut at these places without changing its
ids.  Such pieces repeat a lot: each worker keeps the ids of those it has met
and encodes only new ones.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from vigil.llm.words import Prefixes, _VALUES, buffers, ranges

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_PUNCTUATION = np.array([0x21 <= c < 0x7F and not chr(c).isalnum() for c in range(256)])
_ALNUM = np.array([c < 0x7F and chr(c).isalnum() for c in range(256)])
#: Last two bytes of the wider Unicode blanks; a text isn't cut after one of these.
_WIDE = np.array([0xC285, 0xC2A0, 0x9A80, *range(0x8080, 0x808B), 0x80A8, 0x80A9, 0x80AF, 0x819F], np.uint16)


def file_bytes(spark: SparkSession, path: str) -> bytes:
    """A small file, such as a tokenizer's, from this machine's disk or any store Spark reads."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def cut_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces start: at each text's start, at blanks after something else, at punctuation after a letter or digit."""
    blank = _BLANK[data]
    cut = blank.copy()
    cut[1:] &= ~blank[:-1]
    at = np.flatnonzero(cut)
    at = at[at > 1]
    before = (data[at - 2].astype(np.uint16) << 8) | data[at - 1]
    cut[at[(before >= 0x8080) & np.isin(before, _WIDE)]] = False
    stop = np.flatnonzero(_PUNCTUATION[data])
    stop = stop[stop > 1]
    last, before = data[stop - 1], data[stop - 2]
    accented = (before == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7)  # Latin-1 letters
    cut[stop[_ALNUM[last] | accented]] = True
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes batches of texts; ``encode_pieces`` gives the ids of a list of byte strings, one array each.

    The ids of up to ``most`` pieces are kept, some 150 bytes each.
    """

    def __init__(self, encode_pieces: Callable[[list[bytes]], list], most: int = 300_000):
        self.encode_pieces, self.most = encode_pieces, most
        self.forget()

    def forget(self) -> None:
        self.places, self.ids, self.used = {}, np.zeros(1 << 20, np.uint32), 0
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, pieces: list[bytes]) -> None:
        found = self.encode_pieces(pieces)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        new = self.used + int(lengths.sum())
        if new > len(self.ids):
            self.ids = np.r_[self.ids[: self.used], np.zeros(2 * new - self.used, np.uint32)]
        self.ids[self.used : new] = np.concatenate(found)
        self.starts = np.r_[self.starts, self.used + np.cumsum(lengths) - lengths]
        self.lengths, self.used = np.r_[self.lengths, lengths], new

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the bounds of each text's ids; null counts as empty."""
        data, bounds = buffers(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        starts = cut_points(data, bounds)
        ends = np.r_[starts[1:], len(data)]
        names, first, which = np.unique(Prefixes(_VALUES[data]).spans(starts, ends), return_index=True, return_inverse=True)
        if len(self.places) > self.most:
            self.forget()
        known = self.places
        places = np.fromiter((known.get(x, -1) for x in names.tolist()), np.int64, len(names))
        new = np.flatnonzero(places < 0)
        if len(new):
            raw = data.tobytes()
            places[new] = np.arange(len(known), len(known) + len(new))
            self._learn([raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            known.update(zip(names[new].tolist(), places[new].tolist()))
        places = places[which]
        lengths = self.lengths[places]
        ids = self.ids[ranges(self.starts[places], lengths)]
        return ids, np.r_[0, np.cumsum(lengths)][np.searchsorted(starts, bounds)]


@functools.lru_cache(1)  # a worker process keeps what it has learned from task to task
def library_encoder(tokenizer_json: bytes) -> Encoder:
    """Ids as the ``tokenizers`` library gives them; strings of special tokens are ordinary text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.encode_special_tokens = True

    def encode_pieces(pieces: list[bytes]) -> list:
        found = []
        for i in range(0, len(pieces), 10_000):
            some = [p.decode() for p in pieces[i : i + 10_000]]
            found += [e.ids for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        return found

    return Encoder(encode_pieces)
