"""Fill-in-middle documents against plain string slicing, and back."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kedai.llm.fill_in_middle import SWAP, fill_in_middle, original, rearrange, restore, rotate

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "one", "  one  two\n\n", "holds <M> already", "é 漢字 😀   end\t", "a\x1fb \x85c", "word " * 40_000]


def sliced(text, form, first, second):
    units = UNITS.findall(text)
    a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if form == "plain" or not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return text, len(units), "plain", None, None
    output = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return output, len(units), form, len(prefix), len(middle)


@given(st.text(" \t\nabé漢😀<PSM> "), st.sampled_from(["plain", "spm", "psm"]), st.integers(0, 2 ** 32 - 1),
       st.integers(0, 2 ** 32 - 1))
def test_any_text_is_cut_as_by_slicing_and_restored(text, form, first, second):
    moved = rearrange(text, form, first, second)
    assert moved == sliced(text, form, first, second)
    assert original(moved[0], moved[2]) == text


def test_long_blocks_rotate_in_place():
    text = bytearray(i * i % 251 for i in range(5 * SWAP + 7))
    expected = text[:3] + text[2 * SWAP + 5:] + text[3:2 * SWAP + 5]
    rotate(text, 3, 2 * SWAP + 5)
    assert text == expected


def test_documents_follow_the_hash_of_their_id(spark):
    rows = [(i, ODD_TEXTS[i % len(ODD_TEXTS)], "clash", i) for i in range(60)] + [(None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    found = restore(fill_in_middle(docs)).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "spm", "psm"}
    texts = {r[0]: r[1] or "" for r in rows}
    for r in found:
        digest = hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        form = "plain" if h[2] % 100 >= 50 else "spm" if h[3] % 100 < 80 else "psm"
        expected = sliced(texts[r.doc_id], form, h[0], h[1])
        assert (r.output, r.n, r.form, r.prefix_chars, r.middle_chars) == expected
        assert r.text == texts[r.doc_id]


def test_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert restore(fill_in_middle(docs)).where(F.lit(True)).count() == 0
