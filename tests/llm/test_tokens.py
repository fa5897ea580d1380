"""Token pieces, packing, SentencePiece round trips and shards, against the libraries and the stated laws."""

import collections
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import training_sequences
from kedai.llm import packing, piece_codec
from kedai.llm.packing import pack, ID_BYTES
from kedai.llm.queries import byte_vocabulary
from kedai.llm.sharding import balanced_shards

# The same vocabulary for the tokenizers library, which packing does not use.
LIBRARY_FILE = byte_vocabulary().replace(".tiktoken", ".json")
PARTS = list(" \n\t  aZé漢1'!.\x1c\x1f\xa0　▁\x85​\x00😀s") + ["'s", "  ", "\r\n", "ation", "<|endoftext|>", "<s>"]


def odd_texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(40))) for _ in range(n)]


def test_cached_words_encode_as_whole_texts():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(LIBRARY_FILE)
    texts = odd_texts(3000, 1)
    own = packing._encoder(byte_vocabulary()).encode_texts(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in own] == [
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_merges_match_sentencepiece():
    vocabulary = piece_codec._vocabulary(piece_codec.default_model())
    texts = odd_texts(3000, 2) + ["theation" * 2000, "", " "]
    assert [i.tolist() for i in vocabulary.encode(texts)] == vocabulary.library.encode(texts)
    words = {w for t in texts for w in piece_codec.WORDS.findall(vocabulary.library.normalize(t))} - {piece_codec.SPACE}
    for word in words:  # the agenda by itself, without the library's correction
        assert vocabulary.encode_word(word) == vocabulary.library.encode(word[1:])
        assert vocabulary._merge_short(word) == vocabulary._merge_long(word)


def test_pieces_decode_to_the_text(spark):
    model = piece_codec.default_model()
    texts = ["Hello  wörld 漢", None, "", "a\nb"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    ids = docs.select("doc_id", piece_codec.encode("text", model).alias("ids"))
    rows = ids.withColumn("back", piece_codec.decode("ids", model)).orderBy("doc_id").collect()
    assert [r.back for r in rows] == ["Hello  wörld 漢", "", "", "a\nb"]
    assert rows[1].ids == []
    both = docs.select("doc_id", piece_codec.round_trip("text", model).alias("c")).select("doc_id", "c.*")
    assert [(r.ids, r.text) for r in both.orderBy("doc_id").collect()] == [(r.ids, r.back) for r in rows]


@pytest.mark.parametrize("seed", range(5))
def test_plans_place_every_piece_without_overlap(seed):
    rng = random.Random(seed)
    lengths = [min(64, int(rng.paretovariate(0.7))) for _ in range(rng.choice([1, 30, 4000]))]
    slots = packing.plan_sequences(collections.Counter(lengths), 64)

    taken, numbers = collections.defaultdict(list), collections.Counter()
    keys = list(zip(slots.length.tolist(), slots.first.tolist()))
    for length in lengths:
        at = max(i for i, key in enumerate(keys) if key <= (length, numbers[length]))
        beyond = numbers[length] - keys[at][1]
        numbers[length] += 1
        taken[int(slots.sequence[at] + beyond // slots.each[at])].append(
            (int(slots.offset[at] + beyond % slots.each[at] * length), length))
    for pieces in taken.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert len(taken) <= -(-sum(lengths) // 64) * 1.05 + 1


def test_packed_documents(spark):
    from tokenizers import Tokenizer

    texts = ["word " * n for n in (0, 1, 5, 40, 90)] + [None, "x"] * 3
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs, byte_vocabulary(), 16).orderBy("doc_id", "piece").collect()
    library = Tokenizer.from_file(LIBRARY_FILE)
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own])
        assert ids.tolist() == library.encode(text or "").ids + [0]
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own[:-1]]).tolist()
        assert all(r.length == 16 for r in own[1:]) and all(zlib.crc32(r.ids) == r.ids_crc32 for r in own)
    assert packing.pack_documents(docs.where("false"), byte_vocabulary(), 16).count() == 0


def test_shards_are_even_and_keep_groups_together(spark):
    groups = ["hot"] * 200 + [f"g{i // 3}" for i in range(150)] + [None] * 250
    docs = spark.createDataFrame([(i, g, 1) for i, g in enumerate(groups)], "doc_id long, group string, n int")
    rows = balanced_shards(docs, 7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(600))
    by_shard = collections.defaultdict(list)
    of_group = collections.defaultdict(set)
    for r in rows:
        by_shard[r.shard].append(r.slot)
        of_group[r.group].add(r.shard)
    assert {len(s) for s in by_shard.values()} == {85, 86}
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    split = [g for g, shards in of_group.items() if g and g != "hot" and len(shards) > 1]
    assert len(split) <= 2
    assert len(of_group["hot"]) <= 5
    assert balanced_shards(docs.where("false"), 7).count() == 0


def test_the_vocabulary_folder_is_a_setting():
    assert byte_vocabulary().startswith(os.environ["TOKENIZER_DIR"])


def test_shards_keep_pairs_together_where_every_row_has_a_copy(spark):
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.floor(F.col("id") / 2).alias("group"))
    found = balanced_shards(docs, 8)
    assert {r["count"] for r in found.groupBy("shard").count().collect()} == {1000}
    assert found.groupBy("group").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() <= 16


def test_training_sequences_hold_their_tokens(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one text"), (2, "another, longer text")], "doc_id long, text string")
    pieces = training_sequences(spark, docs, str(tmp_path)).collect()
    assert all(len(p.ids) == ID_BYTES * p.length and zlib.crc32(p.ids) == p.ids_crc32 for p in pieces)
    assert {p.doc_id for p in pieces} == {1, 2}


def test_pieces_fill_sequences_without_gaps(spark):
    lengths = [1, 1, 3, 3, 3, 5, 7, 8, 8, 2] * 7
    rows = [(i // 2, n, b"ids", -1) for i, n in enumerate(lengths)] + [(0, 1, b"ids", -1)] * 3  # repeated rows among them
    pieces = spark.createDataFrame(rows, "doc_id long, length long, ids binary, sequence_id int")
    packed = pack(pieces, ["doc_id"], 8)
    assert packed.columns == ["doc_id", "length", "ids", "sequence_id", "offset"]
    found = packed.collect()
    assert sorted((r.doc_id, r.length) for r in found) == sorted((r[0], r[1]) for r in rows)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 8
    assert len(sequences) <= -(-sum(r[1] for r in rows) // 8) + 2
    assert pack(pieces.where("false"), ["doc_id"], 8).count() == 0
