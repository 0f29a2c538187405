"""Encode and decode with SentencePiece models through the Tokenizers library.

A model file is a protobuf message of pieces, scores and normaliser settings. It is
read field by field and rebuilt as a ``Tokenizer`` with the same normaliser,
white-space marker, merges or unigram scores, and byte fallback. That encodes batches
much faster, and is held against the original library for each model that is loaded.
"""

from __future__ import annotations

import codecs
import os
import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers

from tidemark.llm.rows import free_memory, map_rows, tidied

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

#: Texts on which a rebuilt tokenizer must agree with the original library.
PROBES = (
    "", " ", "Hello world", "  two  spaces and\ta tab\nnew line \r\n", "Éêaux straße año", "汉字 かな 한국어 🙂 é", "<s> </s> <unk> <0x0A> ▁x",
    "a" * 300, " " * 40 + "x" + " " * 17, "0123456789 3.14159 --==>> {[(", " ​﻿", "x" + " y" * 200,
)


def _wire(message: bytes) -> Iterator[tuple[int, object]]:
    """Field numbers and raw values of a protobuf message."""

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    at = 0
    while at < len(message):
        key = varint()
        number, kind = key >> 3, key & 7
        if kind == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield number, message[at : at + size]
        at += size


@dataclass
class PieceModel:
    """What a model file says: pieces with scores and types, and how text is normalised."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    leading_space: bool = True
    single_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _wire(data):
            if number == 1:
                piece = dict(_wire(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_wire(value))
                model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                spec = dict(_wire(value))
                model.character_map = spec.get(2, b"")
                model.leading_space, model.single_spaces = bool(spec.get(3, 1)), bool(spec.get(4, 1))
        if model.kind not in (UNIGRAM, BPE) or any(t == USER_DEFINED for _, _, t in model.pieces):
            raise ValueError("only unigram and BPE models without user-defined pieces can be rebuilt")
        return model

    def _merges(self) -> list[tuple[str, str]]:
        """Every way to join two pieces into a third, best result first."""
        known = {p for p, _, t in self.pieces if t == NORMAL}
        ranked = sorted((-score, i, p) for i, (p, score, t) in enumerate(self.pieces) if t == NORMAL and len(p) > 1)
        return [(p[:k], p[k:]) for _, _, p in ranked for k in range(1, len(p)) if p[:k] in known and p[k:] in known]

    def tokenizer(self) -> Tokenizer:
        unknown = next(i for i, (_, _, t) in enumerate(self.pieces) if t == UNKNOWN)
        if self.kind == BPE:
            vocabulary = {p: i for i, (p, _, _) in enumerate(self.pieces)}
            model = models.BPE(vocabulary, self._merges(), unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=self.byte_fallback)
        else:
            # The backend would find control pieces in a text that spells their names, so they get names that no text has.
            names = [(f"\x00{p}" if t in (CONTROL, UNKNOWN) else p, s) for p, s, t in self.pieces]
            model = models.Unigram(names, unk_id=unknown, byte_fallback=self.byte_fallback)
        return Tokenizer(model)


class PieceTokenizer:
    """Encodes and decodes batches of texts like the model's own library.

    If no piece runs on from one word into the next, words are encoded apart and the ids
    of frequent ones are kept, which gives the same ids at a fraction of the work.
    """

    def __init__(self, data: bytes, kept_words: int = 30_000):
        self.model, self.kept_words = PieceModel.parse(data), kept_words
        self.backend = self.model.tokenizer()
        self.ids_of: dict[str, bytes] = {"": b""}
        joined = any(re.search(f"[^{SPACE}]{SPACE}", p) for p, _, t in self.model.pieces if t == NORMAL)
        letter = f"[^{SPACE}]"
        if self.model.kind == UNIGRAM:
            # A text that spells the name of a byte piece is cut behind its first character, so that the name isn't found.
            letter = f"(?:(?!<0x[0-9A-F][0-9A-F]>){letter})"
        self.words = re.compile("(?s).+" if joined else f"{SPACE}+{letter}*|{letter}+|<")
        self.characters = normalizers.Precompiled(self.model.character_map) if self.model.character_map else None
        self.bytes_of = [
            bytes([int(p[3:5], 16)]) if t == BYTE else b"" if t == CONTROL else " ⁇ ".encode() if t == UNKNOWN else p.replace(SPACE, " ").encode()
            for p, _, t in self.model.pieces
        ]

    def normalise(self, text: str) -> str:
        if self.characters:
            text = self.characters.normalize_str(text)
        if self.model.single_spaces:
            text = re.sub(" {2,}", " ", text.strip(" "))
        text = (SPACE if text and self.model.leading_space else "") + text.replace(" ", SPACE)
        return text.rstrip(SPACE) if self.model.single_spaces else text

    def forget_words(self) -> None:
        """Release the memory of words encoded so far."""
        self.ids_of = {"": b""}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. New words go to the backend as one batch, which it encodes on several threads."""
        split = [self.words.findall(self.normalise(t)) for t in texts]
        if len(self.ids_of) > self.kept_words:
            self.forget_words()
        new = list({w for words in split for w in words} - self.ids_of.keys())
        for word, found in zip(new, self.backend.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.ids_of[word] = np.array(found.ids, np.int32).tobytes()
        return [np.frombuffer(b"".join(map(self.ids_of.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; bytes that form no character become U+FFFD each."""
        data = b"".join(map(self.bytes_of.__getitem__, ids))
        if self.model.single_spaces:
            data = data.lstrip(b" ")
        elif self.model.leading_space:
            data = data.removeprefix(b" ")
        try:
            return data.decode()
        except UnicodeDecodeError:
            return data.decode(errors="each_byte")


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd", error.start + 1


codecs.register_error("each_byte", _each_byte)


@cache
def load_tokenizer(data: bytes) -> PieceTokenizer:
    """Rebuild the tokenizer of a model file's bytes and verify that it encodes and decodes like the original.

    Every process loads a model once.
    """
    tokenizer = PieceTokenizer(data)
    original = sentencepiece.SentencePieceProcessor(model_proto=data)
    for text, ids in zip(PROBES, tokenizer.encode(list(PROBES)), strict=True):
        if ids.tolist() != original.encode(text) or tokenizer.decode(ids) != original.decode(ids.tolist()):
            raise ValueError(f"the rebuilt tokenizer departs from the original on {text[:40]!r}")
    del original
    free_memory()
    return tokenizer


def _model_bytes(path: str | None) -> bytes:
    """A model file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_documents(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode every ``text``: ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` says whether the ids decode to the very text again; that fails only for
    models whose normaliser alters it. A null text counts as empty and has no ids. Repeated
    rows stay repeated, other columns are ignored, and no documents give no rows. The model
    file is read where this is called and travels with the tasks.
    """
    data = _model_bytes(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        tokenizer = load_tokenizer(data)
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                texts = [t or "" for t in part["text"].to_pylist()]
                ids = tokenizer.encode(texts)
                sizes = np.array([len(i) for i in ids], np.int32)
                tokens = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), np.concatenate(ids))
                same = [tokenizer.decode(i.tolist()) == t for i, t in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], tokens, pa.array(sizes), pa.array(same)], ["doc_id", "token_ids", "n_tokens", "round_trip"])
        # Spark keeps the process for later tasks of any kind.
        tokenizer.forget_words()

    columns = documents.select(F.col("doc_id").cast("long"), "text")
    return columns.mapInArrow(lambda batches: tidied(encode(batches)), "doc_id long, token_ids array<int>, n_tokens int, round_trip boolean")


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``token_ids``; null ids give an empty text."""
    data = _model_bytes(model_path)

    def decode(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokenizer = load_tokenizer(data)
        return ((doc_id, tokenizer.decode(ids or ())) for doc_id, ids in rows)

    return map_rows(encoded.select(F.col("doc_id").cast("long"), "token_ids"), decode, "doc_id long, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all ``documents``."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
