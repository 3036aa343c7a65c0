"""Packing and token counts against the tokenizer itself and plain search."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeline.llm.packing import pack, plan
from storeline.llm.token_counts import count_words, piece_ends, token_counts

ODD = [None, "", " ", "a  b \n c", "don't <|endoftext|> stop", "é ß  x 12,5", "tab\there "]
MARKED = ["<|endoftext|>", "one  <|endoftext|><|endoftext|>two \n<|endoftext|> ", "<|endoftext| > <|endoftext"]


def test_pieces_fill_sequences_and_hold_the_tokenizers_ids(spark, prose):
    rows = [(k, t, 1) for k, t in enumerate([*ODD, *MARKED, *(prose(n, n) for n in range(1, 60, 3)), prose(900, 5), prose(40, 1)])]
    rows += [rows[9], (None, "no id", 1)]
    got = pack(spark.createDataFrame(rows, "doc_id long, text string, length int"), size=64, end=2).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {k: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for k, t, _ in rows}
    places = defaultdict(list)
    for r in got:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        assert r.length == 64 or r.piece == 0
        places[r.sequence_id].append((r.offset, r.length))
    total = sum(len(ids[k]) for k, *_ in rows)
    assert sum(r.length for r in got) == total
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= 1.1 * total / 64 + 1


def test_long_runs_of_one_character_are_packed(spark):
    texts = [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", "\t " * 300_000, "x" * 300_000, "1." * 100_000]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=1024, end=2)
    got = {r.doc_id: r.n for r in got.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert got == {k: len(plain.encode(t, add_special_tokens=False).ids) + 1 for k, t in enumerate(texts)}


def test_plan_places_every_rank_once():
    counts = {1: 500, 3: 7, 5: 40, 8: 9, 10: 2}
    ranks = defaultdict(set)
    for length, first, last, _, _ in plan(counts, 10):
        assert not ranks[length] & set(range(first, last + 1))
        ranks[length] |= set(range(first, last + 1))
    assert {k: len(v) for k, v in ranks.items()} == counts


def test_counts_equal_the_best_of_all_segmentations():
    pieces = {"a": -3.0, "b": -3.5, "ab": -4.0, "ba": -5.0, "bab": -5.5, "aa": -5.9, "c": -2.0}

    def best(word):
        cuts = (c for n in range(len(word)) for c in combinations(range(1, len(word)), n))
        parts = ([word[i:j] for i, j in zip((0, *c), (*c, len(word)))] for c in cuts)
        return min((-sum(map(pieces.get, p)), len(p)) for p in parts if all(x in pieces for x in p))[1]

    words = {format(k, "b").translate({48: "a", 49: "b"}) for k in range(2, 200)} | {"cab", "caab"}
    assert count_words(words, pieces, piece_ends(pieces)) == {w: best(w) for w in words}
    assert count_words(["é"], pieces, piece_ends(pieces)) == {"é": 2}


def test_token_counts_of_odd_rows(spark):
    got = token_counts(spark.createDataFrame([(k, t) for k, t in enumerate(ODD)], "doc_id long, text string")).collect()
    assert [r.n_words for r in got] == [len((t or "").split()) for t in ODD]
    assert all((r.n_tokens > 0) == (r.n_words > 0) for r in got)
