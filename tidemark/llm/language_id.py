"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. One binary classifier for each position of
the code predicts that bit from letter trigrams, and the language whose codeword costs
the least, by a loss weighted with each classifier's reliability, is the answer. A few
wrong bits still decode to the right language; two codewords at nearly the same cost
mark a text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product
from string import ascii_letters

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.rows import free_memory, map_rows

BUCKETS = 1 << 13
#: Bytes looked at together; longer texts are read in pieces.
PIECE = 1 << 19
UNDETERMINED = "und"
#: A text whose nearest codeword leads by less is ambiguous, if the classifiers know this share of its trigrams.
LEAST_LEAD = 0.25
LEAST_KNOWN = 0.5

# ASCII letters in lower case and all other letters' bytes stay; the rest of ASCII becomes a space.
LETTERS = bytes(ord(chr(i).lower()) if chr(i) in ascii_letters else i if i >= 128 else 32 for i in range(256))


def _pieces(texts: Iterable[str]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts as bytes, several short ones or a piece of a long one at a time, with the text number of each part."""
    numbers, parts, size = [], [], 0
    for i, text in enumerate(texts):
        data = b" " + text.encode().translate(LETTERS) + b" "
        for start in range(0, len(data) - 2, PIECE):
            part = data[start : start + PIECE + 2]
            if size + len(part) > 2 * PIECE:
                yield numbers, parts
                numbers, parts, size = [], [], 0
            numbers.append(i)
            parts.append(part)
            size += len(part)
    if parts:
        yield numbers, parts


def _buckets(data: bytes) -> np.ndarray:
    """The bucket of the trigram around each inner byte; spaces have the extra bucket ``BUCKETS``."""
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    trigram = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    hashed = (trigram * np.uint32(2654435761)) >> np.uint32(19)
    hashed[b[1:-1] == 32] = BUCKETS
    return hashed


def trigram_shares(texts: Iterable[str]) -> np.ndarray:
    """One row of trigram shares for each text."""
    rows = []
    for text in texts:
        counts = np.bincount(_buckets(b" " + text.encode().translate(LETTERS) + b" "), minlength=BUCKETS + 1)[:BUCKETS]
        rows.append(counts / max(1, counts.sum()))
    return np.array(rows, np.float32).reshape(-1, BUCKETS)


#: A trigram bucket that a text has, and its share. Buckets count down in big-endian, so texts sort by these bytes as they would by all their shares.
PRESENT = np.dtype([("from_last", ">u2"), ("share", "<f4")])


def present_shares(shares: np.ndarray) -> bytes:
    """The trigram shares of one text without its zeros, which are nearly all of them."""
    buckets = np.flatnonzero(shares)
    present = np.empty(len(buckets), PRESENT)
    present["from_last"], present["share"] = BUCKETS - buckets, shares[buckets]
    return present.tobytes()


def all_shares(texts: list[bytes]) -> np.ndarray:
    """One row of trigram shares for each text, from those that are present."""
    shares = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(shares, texts, strict=True):
        present = np.frombuffer(text, PRESENT)
        row[BUCKETS - present["from_last"].astype(int)] = present["share"]
    return shares


def codewords(n: int, seed: int = 1) -> np.ndarray:
    """A row of +1 and -1 for each of n languages: all ways to part up to 5 of them, else the best of some random codes."""
    if n <= 5:
        parts = [bits for bits in product((1, -1), repeat=n) if bits[0] == 1 and -1 in bits]
        return np.array(parts or [[1]], np.float32).T
    random = np.random.default_rng(seed)
    codes = [random.choice([-1.0, 1.0], (n, 12 + int(8 * np.log2(n)))).astype(np.float32) for _ in range(50)]
    return min(codes, key=lambda c: (c @ c.T - 1e9 * np.eye(n)).max())


@dataclass(frozen=True)
class LanguageModel:
    """Codewords by language and one linear classifier for each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(cls, shares: np.ndarray, languages: list[str], smoothing: float = 1e-4) -> LanguageModel:
        """Least-squares classifiers of each bit; a bit weighs more the fewer training texts it gets wrong."""
        known = sorted(set(languages))
        code = codewords(len(known))
        target = code[[known.index(x) for x in languages]]
        bias = target.mean(0)
        gram = shares @ shares.T
        weights = shares.T @ np.linalg.solve(gram + smoothing * np.eye(len(gram), dtype=np.float32), target - bias)
        right = (np.sign(shares @ weights + bias) == target).mean(0)
        return cls(known, code, np.vstack([weights, np.zeros(len(bias))]).astype(np.float32), bias, np.maximum(right - 0.5, 0.01))

    def bits(self, texts: list[str]) -> np.ndarray:
        """Each classifier's output for each whole text."""
        return self.read(texts)[0]

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each classifier's output for each whole text, and the share of its trigrams that the training texts had."""
        known = (self.weights != 0).any(1, keepdims=True)
        counted = np.hstack([self.weights, known, np.ones((BUCKETS + 1, 1), np.float32)])
        counted[BUCKETS] = 0
        sums = np.zeros((len(texts), counted.shape[1]))
        for numbers, parts in _pieces(texts):
            starts = np.cumsum([0, *(len(p) for p in parts[:-1])])
            # The last two trigrams of a part run on into the next one and don't count.
            buckets = np.append(_buckets(b"".join(parts)), [BUCKETS, BUCKETS])
            ends = starts[1:]
            buckets[ends - 1] = buckets[ends - 2] = BUCKETS
            np.add.at(sums, numbers, np.add.reduceat(counted[buckets], starts, axis=0))
        means = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
        return means[:, :-1] + self.bias, means[:, -1]

    def decode(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of the nearest codeword for each row, the probability given to it, and its lead.

        The lead over the second nearest codeword is the mean output, towards the nearest, of the
        classifiers that tell the two apart: about 1 for a clear text and 0 halfway between two
        languages, however many languages there are.
        """
        loss = np.maximum(0, 1 - bits[:, None, :] * self.code[None]) ** 2
        cost = (loss * self.reliability).sum(2) / self.reliability.sum()
        chance = np.exp(-4 * (cost - cost.min(1, keepdims=True)))
        best, score = cost.argmin(1), chance.max(1) / chance.sum(1)
        if len(self.code) == 1:
            return best, score, np.ones(len(bits))
        second = np.argsort(cost, axis=1, kind="stable")[:, 1]
        apart = (self.code[best] - self.code[second]) / 2 * self.reliability
        return best, score, (np.clip(bits, -1, 1) * apart).sum(1) / np.abs(apart).sum(1)


def fit_language_model(labelled: DataFrame, rows_per_language: int = 500) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of up to ``rows_per_language`` distinct texts of each language, those with the lowest hashes.

    Rows without a language or a letter are passed over; without any others there is no model.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang", F.xxhash64("text").alias("hash"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    lowest = labelled.select("lang", "hash").distinct().withColumn("place", place).where(F.col("place") <= rows_per_language)
    limits = lowest.groupBy("lang").agg(F.max("hash").alias("limit"))
    # Copies of a text fall together before anything of it is sent on.
    picked = labelled.join(F.broadcast(limits), "lang").where("hash <= limit").groupBy("lang", "hash").agg(F.min("text").alias("text")).select("text", "lang")

    def features(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((lang, present_shares(trigram_shares([text])[0])) for text, lang in rows)

    rows = sorted(map(tuple, map_rows(picked, features, "lang string, shares binary").collect()))
    if not rows:
        return None
    return LanguageModel.fit(all_shares([s for _, s in rows]), [lang for lang, _ in rows])


def language_of(text: Column, model: LanguageModel | None, least_lead: float = LEAST_LEAD) -> Column:
    """``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` of whole texts, as one struct column.

    A text that is null or has no letter, and every text if there is no model, is ``und``
    with score 0. A text is ambiguous if the nearest codeword leads the next by less than
    ``least_lead``, as in a text that is half in one language and half in another. A text of
    mostly unknown trigrams, such as a rare word alone, says little for any language, and isn't ambiguous.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    if model is None:
        return unknown

    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(model.languages, object)
        for texts in batches:
            bits, familiar = model.read([t or "" for t in texts])
            best, score, lead = model.decode(bits)
            known = texts.notna().to_numpy()
            yield pd.DataFrame({"lang_pred": np.where(known, names[best], UNDETERMINED), "score": np.where(known, score, 0.0), "ambiguous": known & (lead < least_lead) & (familiar >= LEAST_KNOWN)})
        free_memory()

    return F.pandas_udf(identify, "lang_pred string, score double, ambiguous boolean")(F.when(text.rlike(r"\p{L}"), text))


def identify_languages(documents: DataFrame, model: LanguageModel | None, least_lead: float = LEAST_LEAD) -> DataFrame:
    """``doc_id`` and the columns of ``language_of`` for every ``text``.

    Repeated rows are judged alike, other columns are ignored, and no documents give no rows.
    """
    return documents.select("doc_id", language_of(F.col("text"), model, least_lead).alias("found")).select("doc_id", "found.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all ``documents``, learned from the three quarters that aren't held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(documents.where(~held_out(F.col("doc_id"))))
    return identify_languages(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
