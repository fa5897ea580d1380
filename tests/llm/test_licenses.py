"""The licence scan against a plain search for phrases, and on whole, edited and partial notices."""

import re

from kedai.llm.license_scan import find_licenses, words_of
from kedai.llm.license_texts import NOTICES, PHRASES

MIT = next(t.text for t in NOTICES if t.label == "mit")
ODD_TEXTS = [
    None, "", "...", "Under the MIT License, under the MIT\nlicense", "under the é MIT license",
    "Apache License, Version 2.0 and CC-BY-NC; CC BY NC ND", "mit license under the", "the MIT license" * 3,
    "license " * 3000 + "under the mit license", "cc " * 50 + "by nc", "ünder the mit license",
]


def scanned(spark, texts):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, places string")
    return {r.doc_id: r for r in find_licenses(docs).collect()}


def test_every_place_of_a_phrase_is_found(spark):
    found = scanned(spark, ODD_TEXTS)
    assert len(found) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = {(at, t.label) for t in PHRASES for at in range(len(words))
                  if words[at:at + len(words_of(t.text))] == words_of(t.text)}
        assert found[i].n_words == len(words)
        assert sorted((p.start, p.label) for p in found[i].places if p.named) == sorted(places)


def test_notices_are_found_in_edited_copies_but_not_in_other_texts(spark):
    words = MIT.split()
    edited = " ".join(words[:30] + ["(the", "tool)"] + words[30:])
    no_key = MIT.replace("merge, publish,", "")
    found = scanned(spark, ["Copyright (c) somebody\n\n" + MIT, edited, no_key, " ".join(sorted(words)), "software and rights"])
    labels = [{p.label for p in found[i].places} for i in range(5)]
    assert labels == [{"mit"}, {"mit"}, set(), set(), set()]
    assert found[0].places[0].start == 3 and found[0].places[0].score == 1


def test_each_notice_is_known_by_its_own_text(spark):
    found = scanned(spark, [t.text for t in NOTICES])
    assert all(t.label in {p.label for p in found[i].places} for i, t in enumerate(NOTICES))


def test_an_empty_table_stays_empty(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
