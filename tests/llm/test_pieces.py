"""Encoding and decoding against the library itself, with and without a character map."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from shoplane.llm.pieces import (PieceModel, character_map, decode_pieces, encode_pieces,
                                 packed_ids)

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts: runs of spaces, half- and full-width forms, ligatures, marks and other scripts.
TEXTS = ["", " ", "a", " a  b ", "one\n two\t▁x", "ｶﾞ① ﬁne  Ⅳ", "été  x", "\U0001F600 <s> </s>",
         "한국어　テスト", "  ", "​", "x" * 300, "½ ™ ﷽", "مرحبا", "a\u0000b", "　a　"]


@pytest.fixture(scope="module")
def mapped_model(tmp_path_factory):
    """The same pieces behind the character map that the library builds in, and without extra
    spaces."""
    proto = ModelProto.FromString(open(MODEL, "rb").read())
    built_in = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    proto.normalizer_spec.precompiled_charsmap = ModelProto.FromString(
        built_in.serialized_model_proto()).normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = True
    path = tmp_path_factory.mktemp("model") / "mapped.model"
    path.write_bytes(proto.SerializeToString())
    return str(path)


def encoded(model, texts):
    raw = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in raw])]).astype(np.int64)
    first, ids, start, end = model.encode(np.frombuffer(b"".join(raw), np.uint8), offsets)
    return [[x[a:b].tolist() for x in (ids, start, end)] for a, b in zip(first, first[1:])]


def check_against_library(model_file):
    model = PieceModel(model_file)
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for text, (ids, start, end) in zip(TEXTS, encoded(model, TEXTS)):
        assert ids == library.encode(text, add_bos=True, add_eos=True), text
        pieces = library.encode(text, return_type="proto").pieces
        for piece, a, b in zip(pieces, start[1:], end[1:]):
            if not library.is_byte(piece.id):
                assert (a, b) == (piece.begin, piece.end), (text, piece.piece)


def test_equals_the_library():
    check_against_library(MODEL)


def test_equals_the_library_behind_a_character_map(mapped_model):
    check_against_library(mapped_model)


def test_character_map(mapped_model):
    proto = ModelProto.FromString(open(mapped_model, "rb").read())
    known = character_map(proto.normalizer_spec.precompiled_charsmap)
    assert known["①"] == b"1" and known["ｶﾞ"] == "ガ".encode() and len(known) > 5000
    assert character_map(b"") == {}


def test_spans_are_source_bytes(mapped_model):
    text = "ﬁne  ① x"
    (ids, start, end), = encoded(PieceModel(mapped_model), [text])
    raw = text.encode()
    assert "".join(raw[a:b].decode() for a, b in zip(start, end)).replace(" ", "") == "ﬁne①x"


def test_rows(spark):
    texts = [*TEXTS, None, "word " * 300_000, "a"]
    docs = spark.createDataFrame([(i if i else None, t, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids int")
    made = encode_pieces(docs, MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = {r.doc_id: r for r in made.select(
        "doc_id", "ids", packed_ids(F.col("ids")).alias("packed"),
        decode_pieces(F.col("ids"), MODEL).alias("text")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row, want = got[i or None], library.encode(text or "", add_bos=True, add_eos=True)
        assert row.ids == want and row.text == library.decode(want)
        assert bytes(row.packed) == np.array(want, "<u4").tobytes()
    assert encode_pieces(docs.limit(0), MODEL).collect() == []
