"""Token counts of whole texts by byte-pair merging, without producing token ids.

The adjacent pair with the lowest rank is popped from a heap and merged in a linked list of
symbols until no pair is in the vocabulary. What remains is the number of initial symbols less
the number of merges; a lone character outside the vocabulary counts as its UTF-8 bytes.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"

# Texts are merged part by part; no piece of the vocabulary reaches from one part to the next.
PARTS = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")

# Parts whose counts a worker remembers; when full, it starts anew.
REMEMBERED_PARTS = 400_000


class PartCounts(dict):
    """Token count by part of a text, found by merging when it is first asked for."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, part: str) -> int:
        if len(self) >= REMEMBERED_PARTS:
            self.clear()
        count = self[part] = self.merge(part)
        return count

    def merge(self, part: str) -> int:
        ranks, symbols = self.ranks, [*part, ""]
        after, before = [*range(1, len(part) + 2)], [*range(-1, len(part))]
        pairs = [(ranks[pair], i, pair) for i in range(len(part))
                 if (pair := symbols[i] + symbols[i + 1]) in ranks and symbols[i + 1]]
        heapify(pairs)
        merges = 0
        while pairs:
            _, i, pair = heappop(pairs)
            j = after[i]
            if not symbols[i] or not symbols[j] or symbols[i] + symbols[j] != pair:
                continue
            merges += 1
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and symbols[right]:
                    made = symbols[left] + symbols[right]
                    if made in ranks:
                        heappush(pairs, (ranks[made], left, made))
        unknown = sum(len(s.encode()) - 1 for s in symbols if len(s) == 1 and s not in ranks)
        return len(part) - merges + unknown


@lru_cache(maxsize=2)
def part_counts(model_file: str) -> PartCounts:
    """The vocabulary of a sentencepiece BPE model with byte fallback, as ranks of its pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in ranks):
        raise ValueError(f"{model_file} has pieces that reach over a space or a line break")
    return PartCounts(ranks)


def count_tokens(text: str, counts: PartCounts) -> int:
    if not text:
        return 0
    if "  " in text or SPACE in text or text[0] == " " or " \n" in text:
        parts = PARTS.findall(SPACE + text.replace(" ", SPACE))
    else:
        parts = (SPACE + text.replace(" ", f" {SPACE}").replace("\n", " \n ")).split(" ")
    return sum(map(counts.__getitem__, parts))


def token_count(text: Column, model_file: str) -> Column:
    """Tokens of a text as the model's own library counts them, without begin and end tokens.
    A null text has none. ``model_file`` is read by every worker."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counts = part_counts(model_file)
        return pd.Series([count_tokens(t, counts) for t in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")))
