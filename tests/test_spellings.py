"""Unified merchant names against a comparison of all pairs.  All names are made up for the test."""

from __future__ import annotations

import random
import unicodedata

from vigil.operators.spellings import unify_names


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))} if len(a) > len(b) else {b[:i] + b[i + 1 :] for i in range(len(b))}
    if len(a) != len(b):
        return min(a, b, key=len) in edits
    apart = [i for i in range(len(a)) if a[i] != b[i]]
    return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])


def plain(texts: dict) -> dict:
    def name(t):
        t = unicodedata.normalize("NFC", " ".join(t.split()).lower())
        return t[6:].lstrip() if t.startswith("fraud_") else t

    sizes: dict = {}
    for t, n in texts.items():
        sizes[name(t)] = sizes.get(name(t), 0) + n
    better = {}
    for b in sizes:
        found = [(-sizes[a], a) for a in sizes if a and b and sizes[a] >= 10 * sizes[b] and near(a, b)]
        if found:
            better[b] = min(found)[1]

    def last(n):
        return last(better[n]) if n in better else n

    return {t: last(name(t)) for t in texts if name(t)}


def test_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    texts = {" Big  Shop ": 5000, "BIG SHOP": 100, "fraud_ big shop": 3, "bigshop": 500, "bgshop": 40, "bghsop": 4, "gbhsop": 1, "Café": 50, "Café": 60,
             "cafe": 3, "big sohp": 2, "": 9, "  ": 9, "fraud_": 9, "fraud_fraud_x": 1, "x": 30, "y": 3, "shop 1": 10, "shop 2": 100, "shop 3": 100, "É": 1, "L" * 400: 20, "L" * 399: 1}
    for _ in range(150):
        texts["".join(rng.choices("ab ", k=rng.randint(1, 6))) + "c"] = rng.choice([1, 2, 30, 400, 5000])
    table = spark.createDataFrame([*texts.items(), (None, 5)], "merchant string, transactions bigint").repartition(5)
    found = unify_names(table).collect()
    assert {r.merchant: r.unified_name for r in found} == plain(texts) and {r.merchant: r.transactions for r in found}.items() <= texts.items()
    assert unify_names(table.limit(0)).count() == 0
