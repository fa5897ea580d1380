"""Line, exact and near-duplicate removal on small tables with odd rows."""

import hashlib
import re

import xxhash
from pyspark.sql import functions as F

from kedai.llm import simhash
from kedai.llm.exact_dedup import DigestIndex, deduplicate
from kedai.llm.line_dedup import drop_shared_lines

SCHEMA = "doc_id long, text string, key string, component_id string"  # names that the operators use themselves
LICENCE = "This line of a licence stands in a great many documents."


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "k", None) for i, t in enumerate(texts)], SCHEMA)


def test_shared_lines_stay_in_the_last_document(spark):
    texts = [f"own {i}\n  {LICENCE.upper()}\t\nÉ{i}" for i in range(4)] + [f"{LICENCE}\n{LICENCE}", None, "", "a\n\nb\n"]
    rows = {r.doc_id: r for r in drop_shared_lines(docs(spark, texts)).collect()}
    assert rows[0].text == "own 0\nÉ0" and (rows[0].n_lines, rows[0].n_dropped) == (3, 1)
    assert rows[4].text == texts[4] and rows[4].n_dropped == 0
    assert (rows[5].text, rows[5].n_lines) == ("", 1) == (rows[6].text, rows[6].n_lines)
    assert rows[7].text == texts[7] and rows[7].n_lines == 4


def test_a_line_repeated_in_one_document_counts_once(spark):
    rows = drop_shared_lines(docs(spark, ["\n".join([LICENCE] * 9), LICENCE])).collect()
    assert all(r.n_dropped == 0 for r in rows)


def test_exact_duplicates_and_a_second_load(spark):
    index = DigestIndex(spark, buckets=3)
    first = {r.doc_id: r for r in deduplicate(docs(spark, ["a b", "a  b", "ab", None, " ", " ", "A b"]), index).collect()}
    assert [first[i].keep_id for i in range(7)] == [1, 1, 1, 4, 4, 5, 6]
    assert first[0].group_size == 3 and first[1].kept and not first[0].kept
    assert first[2].digest == hashlib.sha256(b"ab").hexdigest()
    later = docs(spark, ["a b new", "ab     "]).withColumn("doc_id", F.col("doc_id") + 100)
    second = {r.doc_id: r.keep_id for r in deduplicate(later, index).collect()}
    assert second == {100: 100, 101: 1}
    assert {r.doc_id: r.keep_id for r in deduplicate(later, index).collect()} == second
    assert index.read().count() == 5


def brute_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    base = [f"w{i * i % 97}" for i in range(400)]
    texts = [" ".join(base[:390 + i % 10]) + f" end{i // 10}" for i in range(60)]
    texts += [None, "", "one", "One", "É é É é", "x " * 3000, "two words"] + [f"other {i} text {i * 7}" for i in range(20)]
    prints = [brute_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    found = simhash.near_duplicates(docs(spark, texts)).withColumn("hex", simhash.as_hex(F.col("fp"))).collect()
    assert {r.doc_id: (r.hex, r.component_id) for r in found} == {
        i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, component))}


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    prints = [(1 << i) | (1 << j) for i in range(12) for j in range(i)] + [(0xFFFF << 40) + i for i in range(8)]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 2)
    found = {r.node: r.component for r in simhash.connected_components(links, "a", "b").collect()}
    assert len(found) == len(prints) and len(set(found.values())) == 2


def test_masks_cover_every_pair_within_the_radius():
    masks = [m & (2 ** 64 - 1) for m in simhash.covering_masks(3)]
    for a in range(64):
        for b in range(a, 64):
            for c in range(b, 64):
                differing = 1 << a | 1 << b | 1 << c
                assert any(not m & differing for m in masks)


def test_empty_tables(spark):
    none = docs(spark, ["x"]).where("false")
    assert drop_shared_lines(none).count() == deduplicate(none).count() == simhash.near_duplicates(none).count() == 0
