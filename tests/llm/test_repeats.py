"""Near-duplicates, repeated lines and repeated passages against plain set comparisons."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from samples import documents, words

from vigil.llm import near_duplicates as near
from vigil.llm.repeated_lines import drop_repeated_lines, one_word_apart
from vigil.llm.repeated_passages import cut_repeats


def edited(text: list[str], seed: int, share: float) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice("xyz") + w if rng.random() < share else w for w in text]


def test_groups_equal_all_pairs_comparison(spark):
    bases = [words(s, 120) for s in range(6)]
    texts = {i: " ".join(edited(bases[i % 6], i, (i % 7) / 80)) for i in range(90)}
    sets = {i: {tuple(t.split()[k : k + 3]) for k in range(118)} for i, t in texts.items()}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = near.near_duplicates(documents(spark, texts), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert len(set(group.values())) > 6


def test_large_families_are_compared_by_region(spark, monkeypatch):
    monkeypatch.setattr(near, "FAMILY", 8)
    base = words(3, 200)
    texts = {i: " ".join(edited(base, i, 0.005)) for i in range(40)}
    assert {r.component_id for r in near.near_duplicates(documents(spark, texts), 3, 85).collect()} == {0}


def test_large_families_keep_links_to_one_text_only(spark, monkeypatch):
    monkeypatch.setattr(near, "FAMILY", 16)
    base, texts = words(4, 402), {}
    for i in range(1, 301):  # ten words changed, 30 shingles of 400: 0.86 like the base, about 0.75 like each other
        copy = list(base)
        for at in random.Random(i).sample(range(4, 396, 4), 10):
            copy[at] = f"changed{i}x{at}"
        texts[i] = " ".join(copy)
    texts[150] = " ".join(base)
    apart = list(base)
    for at in range(4, 84, 4):  # 60 shingles: in the same family, but 0.74 like the base
        apart[at] = "apart"
    texts[301], texts[302] = " ".join(apart), " ".join([*apart, "end"])
    found = {r.doc_id: r.component_id for r in near.near_duplicates(documents(spark, texts), 3, 85).collect()}
    assert found == {i: 301 if i > 300 else 1 for i in texts}


def test_text_like_a_large_group_of_close_copies_is_tied_to_it():
    rng = np.random.default_rng(0)
    core = rng.integers(0, 256, near.HASHES, dtype=np.uint8)
    change = lambda share, n: np.where(rng.random((n, near.HASHES)) < share, rng.integers(0, 256, (n, near.HASHES), dtype=np.uint8), core)
    signatures, tied = np.concatenate([change(0.02, 5000), change(0.15, 50)]), set()
    for turn in range(near.ORDERS):
        keys = np.concatenate([np.full((5050, 1), turn, np.uint8), np.roll(signatures, -turn * near.PREFIX, 1)], 1)
        order = np.lexsort(keys.T[::-1])
        batch = pa.RecordBatch.from_arrays([pa.array([k.tobytes() for k in keys[order]]), pa.array(order)], ["key", "node"])
        for edges in near._families(53)(iter([batch])):
            tied |= {*edges.column("a").to_pylist(), *edges.column("b").to_pylist()}
    assert tied >= set(range(5000, 5050))


def test_regions_are_cut_deeper_until_small():
    keys = np.sort(np.random.default_rng(0).integers(0, 3, (500, 8), dtype=np.uint8).view("V8").ravel()).view(np.uint8).reshape(-1, 8)
    keys = keys[np.lexsort(keys.T[::-1])]
    spans = list(near._regions(keys, 2, 20))
    assert spans and all(1 < b - a <= 20 for a, b in spans)


def test_passages_go_from_later_documents_only(spark):
    shared, own = words(1, 50), [words(s, 30) for s in range(10, 14)]
    texts = {3: " ".join(own[0] + shared), 1: " ".join(own[1] + shared + own[2]), 2: " ".join(own[3] + shared[:49])}
    docs = documents(spark, texts)
    found = cut_repeats(docs).collect()
    assert [(r.doc_id, r.text.split(), r.n_removed) for r in found] == [(3, own[0], 50)]


def test_lines_within_one_word_go(spark):
    line = words(5, 12)
    near_copies = [line[:4] + ["other"] + line[5:], line[:7] + line[8:], ["new", *line]]
    far = line[:4] + ["two", "others"] + line[6:]
    texts = {1: " ".join(line) + "\nshort one", 2: "\n".join(map(" ".join, near_copies)) + "\nstays", 3: " ".join(far) + "\nshort one\nshort two"}
    found = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert found == {1: texts[1], 2: "stays", 3: " ".join(far) + "\nshort two"}


def test_short_lines_within_one_character_go(spark):
    first = ["Are is anwh reenen.", "Contents", "Privacy notice", "Überblick über alles", "one two three four five six seven eight", "Menu 1"]
    copies = ["Are,  is anwh reenen.", "Content", "Privacynotice", "Uberblick über alles", "one two three four five six seven", "Are is anwh reene."]
    stay = ["Are is other reenen.", "Menu 2", "Private notices"]
    found = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, {1: "\n".join(first), 2: "\n".join(copies + stay)})).collect()}
    assert found == {1: "\n".join(first), 2: "\n".join(stay)}


def test_one_word_apart():
    assert one_word_apart([1, 2, 3], [1, 2, 3]) and one_word_apart([1, 2, 3], [1, 9, 3]) and one_word_apart([1, 3], [1, 2, 3])
    assert not one_word_apart([1, 2, 3], [3, 2, 1]) and not one_word_apart([1], [1, 2, 3]) and not one_word_apart([2, 3, 9], [1, 2, 3, 4])
