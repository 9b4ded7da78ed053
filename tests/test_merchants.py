import random

import numpy as np
import pytest

from vigil.functions.similarity import Matcher, normalise, rank_candidates, weighted_ratio
from vigil.operators import merchants as m


def test_screening_cascade(spark):
    # Made-up allow-list and requested names for the test.
    allow = m.clean_allowlist(spark.createDataFrame([("  Amazon\t",), ("amazon",), ("",), ("   ",), ("Best Buy",)], "name string"))
    assert sorted(r.name for r in allow.collect()) == ["Amazon", "Best Buy", "amazon"]
    names = spark.createDataFrame([(1, " AMAZON "), (2, "Fraud_Amazon"), (3, "Amazn"), (4, "Zzqx"), (5, None), (6, "")],
                                  "check_id long, merchant_name string")
    out = {r.check_id: r for r in m.screen_names(names, "merchant_name", allow).collect()}
    assert out[1].match_type == "exact" and out[1].matched_name == "Amazon" and out[1].is_legitimate
    assert out[2].match_type == "prefix" and not out[2].is_legitimate
    assert out[3].match_type == "fuzzy" and out[3].matched_name == "Amazon" and round(out[3].score) == 91
    assert out[4].match_type == "none" and len(out[4].suggestions) == 3
    assert out[5].match_type == "none" and not out[5].is_legitimate and out[5].reason == "no name given"
    assert out[6].reason == "not on the allow-list"
    exact = {r.check_id: (r.exact_match, r.matched_name) for r in m.exact_matches(names, allow, "merchant_name").collect()}
    assert exact[1] == (True, "Amazon") and exact[5] == (False, None) and exact[6] == (False, None)


def test_empty_allowlist_fails(spark):
    allow = m.clean_allowlist(spark.createDataFrame([(" ",), ("\t",)], "name string"))
    with pytest.raises(ValueError):
        m.require_names(allow)


def test_allowlist_blocks_give_the_same_matches(spark):
    # Made-up company names for the test.
    listed = [f"Company {c}{d}" for c in "ABCDE" for d in "xyz"]
    allow = m.clean_allowlist(spark.createDataFrame([(n,) for n in listed], "name string"))
    names = ["Compny Ax", "Comp By", "Zzz", ""]
    for block in (4, 100):
        found: dict = {}
        for r in m.closest_names(spark.createDataFrame([(n,) for n in names], "_raw string"), allow, 3, block).collect():
            found.setdefault(r["_raw"], []).append((-r["score"], r["name"]))
        plain = {n: [(-s, c) for c, s in rank_candidates(n, [(c, normalise(c)) for c in listed], 3)] for n in names}
        assert {n: sorted(f)[:3] for n, f in found.items()} == plain


def _company(rng) -> str:
    """A made-up company name: frequent and rare words, repeats, typos, signs and very different lengths."""
    words = ["the", "and", "inc", "llc", "bank", "north", "river", "star", "coffee", "a", "of"]
    own = ["".join(rng.choices("aeiorstnl", k=rng.randint(1, 9))) for _ in range(rng.choice([0, 1, 1, 2, 3]))]
    parts = own + rng.choices(words, k=rng.choice([0, 1, 2, 2, 3, 8]))
    rng.shuffle(parts)
    return rng.choice([" ", " ", "-", ", "]).join(parts)


def test_index_finds_what_a_plain_comparison_finds():
    rng = random.Random(4)
    listed = sorted({_company(rng) for _ in range(300)})
    matcher, plain = Matcher(listed), [(c, normalise(c)) for c in listed]
    names = [_company(rng) for _ in range(70)] + [n[:i] + n[i + 1 :] for i, n in enumerate(rng.sample(listed, 30))] + ["", "?", "zq"]
    for name in names:
        assert matcher.top(name, 3) == rank_candidates(name, plain, 3), name
        lower, upper = matcher.bounds(normalise(name))
        scores = np.array([weighted_ratio(normalise(name), norm) for _, norm in plain])
        assert (lower <= scores).all() and (scores <= upper).all()


def test_few_entries_of_a_long_list_are_compared(monkeypatch):
    rng = random.Random(5)
    listed = list({_company(rng) + " " + _company(rng) for _ in range(20_000)})
    matcher, compared = Matcher(listed), []
    real = Matcher._refined
    monkeypatch.setattr(Matcher, "_refined", lambda *a: compared.append(0) or real(*a))
    for name in rng.sample(listed, 50):
        matcher.top(name.replace("o", "0", 1), 3)
    assert len(compared) < 50 * len(listed) / 10
