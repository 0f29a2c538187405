"""The rebuilt tokenizers against the original library, for merges and for unigram scores."""

from __future__ import annotations

import os
import random
import struct

import pytest
import sentencepiece

from tidemark.llm.piece_tokenizer import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel, decode_documents, encode_documents, load_tokenizer

LETTERS = "abc é\n▁<s>🙂1 "


def message(*fields: tuple[int, object]) -> bytes:
    """A protobuf message of small whole numbers, floats, texts and messages."""
    out = b""
    for number, value in fields:
        kind = {int: 0, float: 5}.get(type(value), 2)
        key = (number << 3) | kind
        out += bytes([key]) if key < 128 else bytes([key & 127 | 128, key >> 7])
        if kind == 0:
            out += bytes([value])
        elif kind == 5:
            out += struct.pack("<f", value)
        else:
            data = value.encode() if isinstance(value, str) else value
            out += (bytes([len(data)]) if len(data) < 128 else bytes([len(data) & 127 | 128, len(data) >> 7])) + data
    return out


def unigram_model(**normaliser: int) -> bytes:
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL), *((f"<0x{i:02X}>", 0.0, BYTE) for i in range(256))]
    pieces += [(p, -2.0 - i / 7, NORMAL) for i, p in enumerate(["▁a", "▁", "ab", "abc", "a", "b", "c", "▁b", "é", "bc", "▁ca"])]
    spec = message((1, "identity"), (3, normaliser.get("leading", 1)), (4, normaliser.get("single", 0)))
    return message(*((1, message((1, p), (2, s), (3, t))) for p, s, t in pieces), (2, message((3, 1), (35, 1))), (3, spec))


@pytest.mark.parametrize("normaliser", [{}, {"single": 1}, {"leading": 0}])
def test_unigram_parity(normaliser):
    data = unigram_model(**normaliser)
    original, rebuilt, r = sentencepiece.SentencePieceProcessor(model_proto=data), load_tokenizer(data), random.Random(1)
    texts = ["".join(r.choices(LETTERS, k=r.randint(0, 30))) for _ in range(300)]
    for text, ids in zip(texts, rebuilt.encode(texts), strict=True):
        assert ids.tolist() == original.encode(text), text
        assert rebuilt.decode(ids) == original.decode(ids.tolist())


def test_merges_parity_and_backend():
    with open(os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model", "rb") as file:
        data = file.read()
    original, rebuilt, r = sentencepiece.SentencePieceProcessor(model_proto=data), load_tokenizer(data), random.Random(2)
    texts = ["".join(r.choices("the in er  \t é漢🙂<>s/0", k=r.randint(0, 60))) for _ in range(500)]
    assert [i.tolist() for i in rebuilt.encode(texts)] == original.encode(texts)
    for ids in ([300, 5, 200, 201], [3 + 0xE2, 3 + 0x82], [300, 0, 1, 2], []):
        assert rebuilt.decode(ids) == original.decode(ids)
    assert len(PieceModel.parse(data).pieces) == original.get_piece_size()


def test_documents(spark):
    rows = [(1, "Hello  world", 0), (2, None, 0), (3, "", 0), (4, "long text " * 100_000, 0), (4, "x", 0), (None, "é\n", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    encoded = encode_documents(docs)
    got = encoded.collect()
    assert len(got) == 6 and all(r.round_trip and r.n_tokens == len(r.token_ids) for r in got)
    assert [r.n_tokens for r in got if r.doc_id in (2, 3)] == [0, 0]
    decoded = sorted((str(r.doc_id), r.text) for r in decode_documents(encoded).collect())
    assert decoded == sorted((str(i), t or "") for i, t, _ in rows)
    assert encode_documents(docs.limit(0)).count() == 0
