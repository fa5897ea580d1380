"""The comparison of sources against exact counts in Python, also where digests are shared."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kedai.llm import source_divergence as audit

SCHEMA = "lang string, source string, text string, digest int, value string"


def counted(rows, min_docs, top):
    documents, uses, result = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        documents[lang or ""].update(set(terms))
        uses[lang or "", source or ""].update(terms)
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= min_docs]
        of = {s: uses[a, s] for a, s in uses if a == lang}
        of[None] = sum(of.values(), Counter())
        share = {}
        for s, n in of.items():
            total = sum(n[t] for t in kept)
            share[s] = {t: 1 + 10 ** 9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for s in filter(lambda s: s is not None, of):
            pairs = sorted((-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in of if o not in (s, None))
            terms = sorted((share[None][t] - share[s][t], t.encode()) for t in kept if of[s][t] and share[s][t] > share[None][t])
            for part, items in (("pair", pairs), ("term", terms[:top])):
                result |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)}
    return result


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "abcdeÉé漢" for b in "XyzŒ"]
    made = [(rng.choice(["en", "de", None]), rng.choice(["one", "two", "three", None]),
             "-".join(rng.choices(words, k=rng.randrange(12)))) for _ in range(150)]
    made += [("en", "no terms", None), ("fr", "a", "rare"), ("fr", "b", ""), ("it", "alone", "word 1 word"), *made[:9]]
    return [(*r, 1, "x") for r in made]


@pytest.mark.parametrize("digests", [None, 7])
def test_shares_are_exact(spark, rows, monkeypatch, digests):
    monkeypatch.setattr(audit, "CELLS", 20)  # so that several tasks share a language
    digest = (lambda t: F.pmod(F.xxhash64(t), F.lit(digests)).cast("long")) if digests else F.xxhash64
    found = [tuple(r) for r in audit.source_divergence(spark.createDataFrame(rows, SCHEMA), 10, 4, digest).collect()]
    assert len(found) == len(set(found)) and set(found) == counted(rows, 10, 4)


def test_an_empty_table_gives_no_rows(spark):
    assert audit.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
