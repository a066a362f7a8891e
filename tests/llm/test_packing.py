"""Packing against the tokenizer itself, and the subset sums against all subsets."""

import itertools
import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeshore.llm.packing import Packer, closest_sum, pack_documents
from lakeshore.llm.tokens import text_bytes
from lakeshore.llm.vocabulary import byte_tokenizer, vocabulary_file
import pyarrow as pa

VOCABULARY = vocabulary_file("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

# Made-up pieces that are hard to cut: contractions, odd white space, a special token.
PIECES = ["word", "Wort's", " ", "  ", "\n", "\t", "\r\n", " ", " ", "\x1c", "\x85", "12", "é", "漢字", "...", "<|endoftext|>", "'ll", "|"]


@settings(max_examples=300)
@given(st.lists(st.lists(st.sampled_from(PIECES)).map("".join), max_size=5))
def test_ids_are_those_of_the_tokenizer(texts):
    ids, bounds = byte_tokenizer(VOCABULARY)(*text_bytes(pa.array(texts, pa.string())))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [
        TOKENIZER.encode(t, add_special_tokens=False).ids for t in texts]


def test_subset_sums_are_the_closest():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randrange(1, 40): rng.randrange(1, 4) for _ in range(4)}
        room = rng.randrange(60)
        chosen = closest_sum(counts, room)
        best = max(s for s in (sum(k * n for k, n in zip(counts, some)) for some in itertools.product(
            *(range(c + 1) for c in counts.values()))) if s <= room)
        assert sum(k * n for k, n in chosen.items()) == best
        assert all(n <= counts[k] for k, n in chosen.items())


def test_windows_are_full_or_powers_of_two():
    rng, packer, pieces = random.Random(4), Packer(64), []
    sizes = [rng.randrange(1, 200) for _ in range(100)]
    for i, size in enumerate(sizes):
        pieces += packer.add(i, size)
    pieces += packer.finish()
    totals = {}
    for document, start, length, window, offset in pieces:
        assert totals.get(window, 0) == offset
        totals[window] = offset + length
    assert sorted(totals) == list(range(packer.windows))
    assert all(t == 64 or t & (t - 1) == 0 for t in totals.values()) and sum(t != 64 for t in totals.values()) <= 6
    covered = sorted((d, p) for d, start, length, _, _ in pieces for p in range(start, start + length))
    assert covered == [(d, p) for d, size in enumerate(sizes) for p in range(size)]


def test_texts_come_back_from_their_pieces(spark):
    texts = {1: "Some words. " * 900, 2: None, 3: "", 4: "é\n\nx", 5: "short one"}
    docs = spark.createDataFrame([(k, v, 1.0) for k, v in texts.items()], "doc_id long, text string, length double")
    pieces = pack_documents(docs, VOCABULARY, window=256).orderBy("doc_id", "start").collect()
    for key, text in texts.items():
        ids = [i for p in pieces if p.doc_id == key for i in p.ids]
        assert ids[-1] == 1 and TOKENIZER.decode(ids[:-1]) == (text or "")
    assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and p.length == len(p.ids) for p in pieces)
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0
