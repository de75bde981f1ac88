"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is the product of its letters'
vectors, each rotated by its place, and a text is the sum of its trigrams' vectors. The sum over
the texts of a language is the language's prototype; a text belongs to the prototype with the
largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.llm.samples import balanced_sample
from shoplane.llm.wordcodes import text_slices

DIMENSIONS = 1024
SLICE_BYTES = 1_000_000
BLOCK = 1024
SEED = 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """By code point: the lower-case letter, or 0 for what is no letter."""
    table = np.zeros(0x110000, np.int32)
    for code in range(len(table)):
        if (c := chr(code)).isalpha():
            table[code] = ord(low) if len(low := c.lower()) == 1 else code
    return table


@lru_cache(maxsize=20_000)
def letter_vector(code: int) -> np.ndarray:
    """The letter's random vector; 0 stands for the gap between words."""
    return np.random.default_rng([SEED, code]).choice(np.array([-1, 1], np.float32), DIMENSIONS)


def text_vectors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One vector per text, and how many letters the text has."""
    n = len(offsets) - 1
    starts_character = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    text = np.repeat(np.arange(n, dtype=np.int32), np.diff(starts_character[offsets]))
    del starts_character
    letter = letters()[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
    found = np.bincount(text[letter > 0], minlength=n)
    keep = letter > 0
    keep[1:] |= letter[:-1] > 0  # the first character after a word stands for the whole gap
    text, letter = text[keep], letter[keep]
    if len(letter) < 3:
        return np.zeros((n, DIMENSIONS), np.float32), found
    alphabet = np.unique(letter)
    place = np.searchsorted(alphabet, letter)
    size = len(alphabet)
    gram = (place[:-2] * size + place[1:-1]) * size + place[2:]
    del place
    whole = text[:-2] == text[2:]
    gram, text = gram[whole], text[:-2][whole]
    if size**3 <= 2**24:
        present = np.zeros(size**3, bool)
        present[gram] = True
        distinct, gram = np.flatnonzero(present), np.cumsum(present, dtype=np.int32)[gram] - 1
    else:
        distinct, gram = np.unique(gram, return_inverse=True)
    vectors = np.stack([letter_vector(int(c)) for c in alphabet])
    made = np.zeros((n, DIMENSIONS), np.float32)
    turned = [np.roll(vectors, k, axis=1) for k in (2, 1, 0)]
    block = max(256, min(BLOCK, 2**20 // n))  # bounds the memory for many trigrams or texts
    for lo in range(0, len(distinct), block):
        own = distinct[lo:lo + block]
        grams = turned[0][own // size**2]
        grams *= turned[1][own // size % size]
        grams *= turned[2][own % size]
        inside = (gram >= lo) & (gram < lo + len(own))
        counts = np.bincount(text[inside].astype(np.int64) * len(own) + gram[inside] - lo, minlength=n * len(own))
        made += counts.reshape(n, -1).astype(np.float32) @ grams
    return made, found


@dataclass
class Profiles:
    """One prototype per language."""

    languages: list[str]
    prototypes: np.ndarray

    def language(self, text: Column) -> Column:
        """A struct of ``lang_pred`` and ``score``, the cosine (0 where it is negative). A text
        without letters and a null text are ``und`` with score 0."""
        languages = np.array([*self.languages, UNKNOWN], object)
        if not self.languages:
            return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
        scale = np.linalg.norm(self.prototypes, axis=1)
        prototypes = self.prototypes / np.maximum(scale, 1e-9)[:, None]

        @F.arrow_udf("lang_pred string, score double")
        def compare(texts: pa.Array) -> pa.Array:
            best, score = [], []
            for _, _, data, offsets in text_slices(texts, SLICE_BYTES):
                vectors, found = text_vectors(data, offsets)
                scale = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
                cosine = vectors @ prototypes.T / scale[:, None]
                best.append(np.where(found > 0, cosine.argmax(axis=1), len(languages) - 1))
                score.append(np.where(found > 0, cosine.max(axis=1).clip(0, 1), 0))
            return pa.StructArray.from_arrays(
                [pa.array(languages[np.concatenate([*best, np.zeros(0, int)])], pa.string()),
                 pa.array(np.concatenate([*score, np.zeros(0)]).astype(float))], ["lang_pred", "score"])

        return compare(F.coalesce(text, F.lit("")))

    def predict(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
                ) -> DataFrame:
        """Per row: the id, ``lang_pred`` and ``score``, as :meth:`language` gives them."""
        return docs.select(id_col, self.language(F.col(text_col)).alias("_made")).select(
            id_col, "_made.lang_pred", "_made.score")


def learn_profiles(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang", per_language: int = 4000) -> Profiles:
    """Bundle a prototype for each language from about ``per_language`` of its texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                vectors, _ = text_vectors(data, offsets)
                names, own = np.unique(batch.column(0).slice(lo, hi - lo).to_pylist(),
                                       return_inverse=True)
                sums = np.stack([vectors[own == k].sum(axis=0) for k in range(len(names))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.tolist(), pa.string()),
                     pa.array(sums.astype(float).tolist(), pa.list_(pa.float64()))],
                    names=["lang", "bundle"])

    sample = balanced_sample(labelled.where(F.col(text_col).isNotNull()), id_col, lang_col,
                             per_language)
    bundles: dict[str, np.ndarray] = {}
    for r in (sample.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
              .mapInArrow(run, "lang string, bundle array<double>").collect()):
        bundles[r.lang] = bundles.get(r.lang, 0) + np.array(r.bundle)
    names = sorted(bundles)
    return Profiles(names, np.array([bundles[n] for n in names], np.float32))
