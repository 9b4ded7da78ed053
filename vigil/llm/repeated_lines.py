"""Removal of lines that repeat an earlier line, word for word or but for one word or character.

Lines are compared as sequences of words.  Two lines are near copies if one
word inserted, left out or replaced turns one into the other, which is so
exactly if they have an equal variant with at most one word deleted.  In lines
of few words one word is too large a share, so these are compared as sequences
of characters in the same way.

1. Equal lines form a class, known by its first occurrence.
2. A near copy shares its first or its last half with the other line, so only
   lines that share a half with a different line go on.
3. These emit all variants with one word or character deleted, as hashes.  Lines that meet in
   a variant are near copies; each finds the earliest one it meets.
4. That pair's edit distance is verified on the words before the line goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.repeated_passages import by_number, keyed, same_row
from vigil.llm.tables import documents, stored
from vigil.llm.words import Prefixes, Words, find_words, mix, ranges, slices

#: Near copies may differ in one word from this many words on, shorter lines in one character from this many characters on.
LEAST_WORDS = 8
LEAST_CHARACTERS = 8
NEW_LINE = 10


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, number within the text, first word and end of every line that has words."""
    breaks = np.r_[0, np.cumsum(words.data == NEW_LINE)]
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    line = breaks[words.starts]
    first = np.flatnonzero(np.r_[True, (line[1:] != line[:-1]) | (text[1:] != text[:-1])][: len(line)])
    ends = np.r_[first[1:], len(line)] if len(first) else first
    text = text[first]
    return text, line[first] - breaks[words.texts[text]], first, ends


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(line, doc_id, row, number, halves, brief) for each line; ``line`` names its words, ``brief`` is true for one or two."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = find_words(part.column("text"))
            text, number, a, b = _lines(words)
            sums, n = Prefixes(words.hashes), b - a
            halves = []
            # Lines whose numbers of words differ by one share one of these; a blank more or less can split or join the middle word.
            for m in (n // 2, np.where(n < LEAST_WORDS - 1, (n - 1) // 2, (n + 1) // 2)):
                name = np.uint64(2) * m.astype(np.uint64)
                halves += [mix(sums.spans(a, a + m) + name), mix(sums.spans(b - m, b) + name + np.uint64(1))]
            several = np.repeat(n > 2, 4)
            several[0::4] |= n == 2
            several[1::4] |= n == 2
            bounds = np.r_[0, np.cumsum(several.reshape(-1, 4).sum(1))]
            taken = part.take(pa.array(text))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(mix(sums.spans(a, b) + n.astype(np.uint64)).view(np.int64)), taken.column("doc_id"), taken.column("row"),
                    pa.array(number), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.stack(halves, 1).ravel()[several].view(np.int64))),
                    pa.array(n < 3),
                ],
                ["line", "doc_id", "row", "number", "halves", "brief"],
            )


def _one_left_out(hashes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number, variant and gap for each span [a, b): itself, with gap -1, and with the entry at ``gap`` left out."""
    sums, n = Prefixes(hashes), b - a
    at = ranges(a, n)
    shorter = sums.without(np.repeat(a, n), at, np.repeat(b, n)) + np.repeat(n - 1, n).astype(np.uint64)
    variants = np.r_[sums.spans(a, b) + n.astype(np.uint64), shorter]
    spans = np.arange(len(a))
    return np.r_[spans, np.repeat(spans, n)], mix(variants), np.r_[np.full(len(a), -1), at - np.repeat(a, n)]


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(line, variant, gap) for each line: itself, with gap -1, and with the word or character at ``gap`` left out."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = find_words(part.column("text"))
            n = np.diff(words.bounds)
            lines, variants, gaps = _one_left_out(words.hashes, words.bounds[:-1], words.bounds[1:])
            # One word less than the least number still equals a longer line without a word.
            used = (n[lines] >= LEAST_WORDS) | ((n[lines] == LEAST_WORDS - 1) & (gaps == -1))
            short = np.flatnonzero(n < LEAST_WORDS)
            texts = [spaced(t) for t in part.column("text").take(pa.array(short)).to_pylist()]
            ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
            characters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
            own, others, places = _one_left_out(mix(characters + np.uint64(1)), np.r_[0, ends][:-1], ends)
            long = np.diff(np.r_[0, ends])[own] >= LEAST_CHARACTERS - (places == -1)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("line").take(pa.array(np.r_[lines[used], short[own[long]]])),
                    pa.array(np.r_[variants[used], others[long]].view(np.int64)), pa.array(np.r_[gaps[used], places[long]]),
                ],
                ["line", "variant", "gap"],
            )


def spaced(line: str) -> str:
    """The words of a line with one blank between them."""
    return b" ".join(line.encode().split()).decode()


def near_copies(a: str, b: str) -> bool:
    """Whether two lines differ in one word at most, or in one character if both have few words."""
    x, y = a.encode().split(), b.encode().split()
    return one_word_apart(x, y) if max(len(x), len(y)) >= LEAST_WORDS else one_word_apart(spaced(a), spaced(b))


def one_word_apart(a: list | str, b: list | str) -> bool:
    """Whether inserting, removing or replacing at most one word (of a string: character) turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("text").to_pylist(), batch.column("other").to_pylist())
        same = pa.array([near_copies(a, b) for a, b in pairs], pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column("line").filter(same)], ["line"])


def _pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the wanted lines of each document, as (line, text)."""
    for batch in batches:
        lines, texts = [], []
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
            own = text.split("\n")
            lines += [w["line"] for w in wanted]
            texts += [own[w["number"]] for w in wanted]
        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.int64()), pa.array(texts, pa.string())], ["line", "text"])


def _leave_out(text: int):
    """Take the lines numbered in the last column, null for none, out of column ``text``; their count replaces that column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *own, gone = batch.columns
            cut, texts = gone.is_valid(), []
            numbers = [set(g) for g in gone.filter(cut).to_pylist()]
            for whole, out in zip(own[text].filter(cut).to_pylist(), numbers):
                texts.append("\n".join(x for i, x in enumerate(whole.split("\n")) if i not in out))
            own[text] = pc.replace_with_mask(own[text], cut, pa.array(texts, own[text].type))
            removed = pc.replace_with_mask(pa.array(np.zeros(len(cut), np.int64)), cut, pa.array([len(n) for n in numbers], pa.int64()))
            yield pa.RecordBatch.from_arrays([*own, removed], [*batch.schema.names[:-1], "n_removed"])

    return run


#: Places compare as one number, so that Spark can aggregate them in hash tables: doc_id first, then the line's number.
_PLACE = "cast(coalesce(doc_id, -9223372036854775808) as decimal(20, 0)) * 1099511627776 + cast(number as decimal(13, 0))"


def _near_copies(lines: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Classes (column ``line``) with a near copy that occurs earlier."""
    halves = lines.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("x"), F.max("line").alias("y")).where("x <> y").select("half")
    chosen = halves.join(shared, "half").select("line").union(lines.where("brief").select("line")).distinct()
    places = stored(classes.join(chosen, "line").select("line", "place"), "chosen-lines")
    held = lines.select("line", "row", "number", F.expr(_PLACE).alias("place")).join(places, ["line", "place"])
    wanted = held.groupBy("row").agg(F.collect_list(F.struct("line", "number")).alias("wanted"))
    texts = stored(docs.join(wanted, "row").select("text", "wanted").mapInArrow(_pick, "line long, text string").dropDuplicates(["line"]), "lines")

    variants = stored(texts.mapInArrow(_variants, "line long, variant long, gap long"), "variants")
    common = variants.groupBy("variant").agg(F.min("line").alias("x"), F.max("line").alias("y")).where("x <> y").select("variant")
    met = stored(variants.join(common, "variant").join(places, "line"), "met")
    # A line meets those that lack the same word, lines that are its variant, and lines of which it is a variant.
    own = met.withColumnRenamed("place", "own")
    alike = met.where("gap >= 0").groupBy("variant", "gap").agg(F.min("place").alias("place"))
    whole = met.where("gap = -1").groupBy("variant").agg(F.min("place").alias("place"))
    longer = alike.groupBy("variant").agg(F.min("place").alias("place"))
    pairs = own.join(alike, ["variant", "gap"]).select("line", "own", "place")
    pairs = pairs.union(own.where("gap >= 0").join(whole, "variant").select("line", "own", "place"))
    pairs = pairs.union(own.where("gap = -1").join(longer, "variant").select("line", "own", "place"))
    pairs = pairs.where("place < own").groupBy("line").agg(F.min("place").alias("place")).join(texts, "line")
    others = texts.withColumnRenamed("text", "other").join(places, "line").drop("line")
    return pairs.join(others, "place").select("line", "text", "other").mapInArrow(_verify, "line long").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents that lose lines, as (row, doc_id, gone): the lines' numbers from 0; see ``keyed`` for ``row``.

    Of equal lines and near copies the earliest stays, in the order of doc_id
    and place in the document; null ids come first.  A line goes if any earlier
    line is within one word of it, whether or not that one stays; between lines of
    under ``LEAST_WORDS`` words, within one character.  Lines without words always
    stay.  Rows equal in all columns lose the same lines.
    """
    docs = keyed(docs).where("text is not null")
    lines = stored(docs.mapInArrow(_describe, "line long, doc_id long, row long, number long, halves array<long>, brief boolean"), "described")
    place = F.expr(_PLACE)
    classes = stored(lines.groupBy("line").agg(F.min(place).alias("place"), F.count("*").alias("n")), "line-classes")
    near = _near_copies(lines, classes, docs).withColumn("near", F.lit(True))
    repeated = classes.withColumnRenamed("place", "first").join(near, "line", "left").where("n > 1 or near")
    gone = lines.drop("halves", "brief").join(repeated, "line").where(F.coalesce("near", F.lit(False)) | (place != F.col("first")))
    return gone.groupBy("row", "doc_id").agg(F.collect_list("number").alias("gone"))


def _cut(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, its columns by number (c0 and so on), and ``n_removed``."""
    gone = repeated_lines(docs)
    joined = by_number(docs).join(gone, same_row(docs, gone), "left").drop("row", "doc_id")
    schema = joined.drop("gone").schema.add("n_removed", "long")
    return joined.mapInArrow(_leave_out(docs.columns.index("text")), schema)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of their texts; documents left without any word they had go altogether."""
    text = F.col(f"c{docs.columns.index('text')}")
    kept = _cut(docs).where((F.col("n_removed") == 0) | text.rlike(r"[^\x20\x09-\x0D]"))
    return kept.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and how many lines it lost."""
    return _cut(documents(spark, sf_dir)).withColumnsRenamed({"c0": "doc_id", "c1": "text"})
