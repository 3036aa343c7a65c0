"""SentencePiece ids and decoded texts against the library on whole texts."""

from __future__ import annotations

import os

import pytest
import sentencepiece

from storeline.llm import pieces

TEXTS = [None, "", " ", "   ", "a", " a", "a ", "a  b   c ", "▁", "a▁b ▁ c", "tab\there\n new\r\nline ", "é ß 日本語 🙂 x12,5", "<s> </s> <unk> <0x41>",
         "x" * 70_000, " " * 70_000, "ab " * 40_000, "1.2." * 20_000, " wide　space", "nul\x00 byte"]


def test_equal_to_encoding_whole_texts(spark, prose, monkeypatch):
    monkeypatch.setattr(pieces, "GROUP_TEXTS", 7)
    rows = [(k, t, "x") for k, t in enumerate([*TEXTS, *(prose(n, n) for n in range(1, 300, 20))])]
    rows += [rows[7], (None, "no id", "x")]
    got = pieces.decode(pieces.encode(spark.createDataFrame(rows, "doc_id long, text string, ids string"))).collect()
    plain = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = [(k, plain.encode(t or "")) for k, t, _ in rows]
    key = lambda row: (row[0] is None, row)
    assert sorted(((r.doc_id, r.ids, r.decoded) for r in got), key=key) == sorted(((k, i, plain.decode(i)) for k, i in ids), key=key)


def test_no_texts_and_no_ids(spark):
    assert not pieces.encode(spark.createDataFrame([], "doc_id long, text string")).collect()
    odd = spark.createDataFrame([(1, None, "a"), (2, [], "b")], "doc_id long, ids array<int>, decoded string")
    assert [tuple(r) for r in pieces.decode(odd).collect()] == [(1, None, None), (2, [], "")]


def test_models_whose_pieces_cross_markers_are_refused():
    from sentencepiece import sentencepiece_model_pb2 as formats
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = formats.ModelProto.FromString(file.read())
    assert pieces.splits_at_markers(model.SerializeToString())
    model.pieces.add(piece="of▁the", score=-1.0)
    assert not pieces.splits_at_markers(model.SerializeToString())
