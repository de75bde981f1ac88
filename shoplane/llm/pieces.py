"""Sentencepiece encoding that keeps each piece's place in the source text, and decoding.

A text is first normalised as the model asks: wherever the model's compiled character map knows a
sequence, the longest one is replaced. Every byte written remembers the source byte that it was
made from. The library then splits the normalised text into pieces, with its own normalisation
switched off, and each piece is projected back to the source bytes that it stands for.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from shoplane.llm.wordcodes import text_slices

SPACE = ord(" ")
SPACE_SIGN = np.frombuffer("▁".encode(), np.uint8)


def character_map(compiled: bytes) -> dict[str, bytes]:
    """The sequences of a compiled character map and what replaces them.

    The map starts with the size of a double-array trie, then come the trie and the replacements,
    each ended by a zero byte. A unit of the trie holds its label in the low byte, a flag for an
    entry that ends there in bit 8, and from bit 9 on the offset to its children.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4:4 + size], "<u4").astype(np.int64)
    replacements = compiled[4 + size:]

    def children(at: np.ndarray) -> np.ndarray:
        return at ^ ((units[at] >> 10) << ((units[at] & 512) >> 6))

    found, labels = {}, np.arange(1, 256)
    at, keys = children(np.array([0])), [b""]
    while len(at):
        to = at[:, None] ^ labels
        known = to < len(units)
        known &= (units[np.where(known, to, 0)] & 0x800000FF) == labels
        parent, label = np.nonzero(known)
        to, keys = to[known], [keys[p] + bytes([c + 1]) for p, c in zip(parent, label)]
        at = children(to)
        for i in np.flatnonzero(units[to] & 256):
            start = int(units[at[i]] & 0x7FFFFFFF)
            found[keys[i].decode()] = replacements[start:replacements.index(b"\0", start)]
    return found


class PieceModel:
    """A sentencepiece model with byte fallback, as its normalisation and its pieces."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        proto = ModelProto.FromString(self.library.serialized_model_proto())
        self.spec = NormalizerSpec()
        self.spec.CopyFrom(proto.normalizer_spec)
        kinds = proto.SentencePiece
        if (not proto.trainer_spec.byte_fallback or not self.spec.escape_whitespaces
                or proto.trainer_spec.treat_whitespace_as_suffix
                or any(p.type == kinds.USER_DEFINED for p in proto.pieces)):
            raise ValueError(f"{model_file} needs byte fallback, escaped spaces before words and no "
                             "pieces defined by its user")
        self.replaced = character_map(self.spec.precompiled_charsmap)
        self.longest = max(map(len, self.replaced), default=0)
        firsts = sorted({key[0] for key in self.replaced})
        self.first = re.compile(f"[{re.escape(''.join(firsts))}]") if firsts else None
        self.size = np.array([0 if p.type == kinds.CONTROL else 1 if p.type == kinds.BYTE
                              else len(p.piece.encode()) for p in proto.pieces])
        proto.normalizer_spec.CopyFrom(NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False,
            escape_whitespaces=False))
        self.splitter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())

    def replacements(self, text: str) -> Iterator[tuple[int, int, bytes]]:
        """Start, end and replacement of the longest known sequence at each place of a text."""
        place = 0
        while m := self.first.search(text, place):
            start = place = m.start()
            for end in range(min(start + self.longest, len(text)), start, -1):
                if (made := self.replaced.get(text[start:end])) is not None:
                    yield start, end, made
                    place = end
                    break
            else:
                place += 1

    def normalise(self, data: np.ndarray, offsets: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The normalised bytes of texts given as bytes and offsets, their offsets, the source byte
        that each normalised byte was made from, and where the part of each source text ends that is
        left of it."""
        source, left = np.arange(len(data)), offsets[1:]
        if self.first and len(data):
            data, offsets, source = self.mapped(data, offsets)
        if self.spec.remove_extra_whitespaces and len(data):
            data, offsets, source, end = without_extra_spaces(data, offsets, source)
            left = np.minimum(left, end)
        # A space becomes the sign of three bytes, and such a sign opens every text.
        width = np.where(data == SPACE, 3, 1)
        opened = np.zeros(len(data), np.int64)
        if self.spec.add_dummy_prefix:
            opened[offsets[:-1][np.diff(offsets) > 0]] = 3
        ends = np.concatenate([[0], np.cumsum(width + opened)])
        made, origin = np.repeat(data, width + opened), np.repeat(source, width + opened)
        for at in (ends[:-1][opened > 0], ends[1:][data == SPACE] - 3):
            for i, byte in enumerate(SPACE_SIGN):
                made[at + i] = byte
        return made, ends[offsets], origin, left

    def mapped(self, data: np.ndarray, offsets: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts after the character map, with their offsets and source bytes."""
        parts, source, sizes = [], [], []
        for lo, hi in zip(offsets, offsets[1:]):
            text = data[lo:hi].tobytes().decode()
            at = last = 0
            size = 0
            for start, end, made in self.replacements(text):
                kept = text[last:start].encode()
                at += len(kept)
                parts += [kept, made]
                source += [np.arange(lo + at - len(kept), lo + at), np.full(len(made), lo + at)]
                size += len(kept) + len(made)
                at += len(text[start:end].encode())
                last = end
            parts.append(data[lo + at:hi].tobytes())
            source.append(np.arange(lo + at, hi))
            sizes.append(size + hi - lo - at)
        return (np.frombuffer(b"".join(parts), np.uint8),
                np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), np.concatenate(source))

    def encode(self, data: np.ndarray, offsets: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Offsets of each text's tokens, their ids with begin and end, and the source bytes
        [start, end) of each, counted from the start of its text."""
        made, cuts, origin, left = self.normalise(data, offsets)
        raw = made.tobytes()
        ids = self.splitter.encode([raw[a:b] for a, b in zip(cuts, cuts[1:])], add_bos=True,
                                   add_eos=True, num_threads=1)
        first = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
        flat = np.concatenate([np.array(x, np.int64) for x in ids])
        ends = np.cumsum(self.size[flat])
        if ends[-1] != len(made):
            raise ValueError("the pieces do not cover the normalised texts")
        text = np.repeat(np.arange(len(ids)), np.diff(first))
        origin = np.append(origin, len(data))
        low, high = offsets[text], np.maximum(left, offsets[:-1])[text]
        start = np.clip(origin[ends - self.size[flat]], low, high) - low
        end = np.clip(origin[ends], low, high) - low
        return first, flat, start, end


def without_extra_spaces(data: np.ndarray, offsets: np.ndarray, source: np.ndarray
                         ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts without spaces at either end and with single ones inside, and the source byte at which
    the spaces at each one's end start."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    solid = data != SPACE
    last = np.full(len(offsets) - 1, -1)
    last[text[solid]] = np.flatnonzero(solid)  # the last one written stays
    after_solid = np.append(False, solid[:-1])
    after_solid[offsets[:-1][np.diff(offsets) > 0]] = False
    keep = solid | (after_solid & (np.arange(len(data)) < last[text]))
    return (data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets], source[keep],
            np.append(source, source[-1] + 1)[last + 1])


@lru_cache(maxsize=2)
def piece_model(model_file: str) -> PieceModel:
    return PieceModel(model_file)


ENCODED = "ids array<int>, starts array<int>, ends array<int>"


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Token ids of every text as the model's library gives them, with begin and end ids, and the
    bytes of the source text that each stands for.

    Returns the id column (null ids and repeated ones stay), ``ids``, ``starts`` and ``ends``
    (bytes, end exclusive). Begin and end ids have empty spans; a character outside the vocabulary
    has one id for each of its bytes. A null text counts as empty. Whole texts are encoded, in
    slices that bound a task's memory. ``model_file`` is read by every worker.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                first, *columns = model.encode(data, offsets)
                first = pa.array(first, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo),
                     *[pa.ListArray.from_arrays(first, pa.array(c, pa.int32())) for c in columns]],
                    names=[id_col, "ids", "starts", "ends"])

    texts = docs.select(id_col, F.col(text_col).alias("_text"))
    kind = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(run, f"`{id_col}` {kind}, {ENCODED}")


def over_ids(made: Callable[[list[list[int]]], list], kind: str) -> Callable[[Column], Column]:
    """A function of arrays of ids, which gets them some thousand rows at a time."""
    @F.arrow_udf(kind)
    def run(ids: pa.Array) -> pa.Array:
        cuts = np.asarray(ids.offsets)
        flat = np.asarray(ids.values)
        return pa.array(made([flat[a:b] for a, b in zip(cuts, cuts[1:])]))

    return run


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text that the model's library makes of token ids; begin and end ids give nothing."""
    return over_ids(lambda rows: [piece_model(model_file).library.decode(row.tolist())
                                  for row in rows], "string")(ids)


def packed_ids(ids: Column) -> Column:
    """Token ids as little-endian unsigned 32-bit integers in one binary value."""
    return over_ids(lambda rows: [row.astype("<u4").tobytes() for row in rows], "binary")(ids)
