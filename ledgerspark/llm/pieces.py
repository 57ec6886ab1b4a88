"""Encoding and decoding of texts with a merge-type SentencePiece model.

The encoder keeps a table over the prefixes of a text: the last token of each
prefix's encoding. That token is unique. It is found among the vocabulary
pieces that end there (an automaton lists them) as the one that may follow the
last token of what stands before it. The ids are then read off backwards.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

# How the model writes a space.
SPACE = "▁"
# Stretches of text up to this length are remembered with their ids. Per
# Python worker, the latest so many of them and of the tested pairs are kept.
# The results are the same without.
REMEMBERED_CHARS = 32
REMEMBERED = 300_000

codecs.register_error("mark_each_byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceModel(dict):
    """The vocabulary of one model file; as a dict, the ids of stretches of
    text that have been encoded before."""

    def __init__(self, model_file: str):
        super().__init__()
        self.older: dict[str, tuple[int, ...]] = {}
        self.model = model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        names = [model.id_to_piece(i) for i in ids]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        self.ids = {names[i]: i for i in ids if i not in special}
        self.cost = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surface = [b"" if model.is_control(i) else bytes([int(names[i][3:5], 16)]) if model.is_byte(i)
                        else model.decode([i]).encode() if model.is_unknown(i)
                        else names[i].replace(SPACE, " ").encode() for i in ids]
        self.sizes = np.array([*map(len, self.surface)])
        self.after_space = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.stretches = re.compile(self._families(), re.DOTALL)
        self.pairs: dict[tuple[str, str], bool] = {}

    def _families(self) -> str:
        """Pattern of stretches that no piece reaches across, so that each can
        be encoded alone: characters that stand side by side in some piece
        belong to one family, with the spaces before them."""
        if any(b == SPACE != a for piece in self.ids for a, b in pairwise(piece)):
            return ".+"
        family = {c: c for piece in self.ids for c in piece if c != SPACE}

        def head(c: str) -> str:
            while family[c] != c:
                c = family[c]
            return c

        for piece in self.ids:
            for a, b in pairwise(piece.lstrip(SPACE)):
                family[head(a)] = head(b)
        members: dict[str, list[str]] = {}
        for c in family:
            members.setdefault(head(c), []).append(c)
        large = sorted((m for m in members.values() if len(m) > 1), key=len, reverse=True)
        return "|".join([f"{SPACE}*[{re.escape(''.join(m))}]+" for m in large] + [f"{SPACE}*[^{SPACE}]", f"{SPACE}+"])

    def merged(self, text: str) -> list[str]:
        """``text`` after all merges, cheapest first and leftmost among equals."""
        parts = list(text)
        costs = [self.cost.get(a + b, np.inf) for a, b in pairwise(parts)]
        while costs and (least := min(costs)) < np.inf:
            i = costs.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            for j in (i - 1, i):
                if 0 <= j < len(costs):
                    costs[j] = self.cost.get(parts[j] + parts[j + 1], np.inf)
        return parts

    def follows(self, left: str, right: str) -> bool:
        """Whether the tokens stay apart when only they are merged; an empty
        ``left`` stands for the start of the text."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        known = self.pairs[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def __missing__(self, stretch: str) -> tuple[int, ...]:
        ids = self.older.get(stretch) or self._encoded(stretch)
        if len(stretch) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[stretch] = ids
        return ids

    def _encoded(self, stretch: str) -> tuple[int, ...]:
        last = ["", *[None if c in self.ids else c for c in stretch]]
        known = self.pairs.get
        for at, piece in self.automaton.iter(stretch):
            if last[at + 1] is None and (before := last[at + 1 - len(piece)]) is not None:
                fits = known((before, piece))
                if fits or fits is None and self.follows(before, piece):
                    last[at + 1] = piece
        tokens, end = [], len(stretch)
        while end:
            tokens.append(last[end])
            end -= len(last[end])
        ids = []
        for token in reversed(tokens):
            if token in self.ids:
                ids.append(self.ids[token])
            else:
                ids.extend(self.bytes[b] for b in token.encode())
        return tuple(ids)

    def encode(self, text: str) -> array:
        """The ids of ``text``, without start or end id."""
        return array("i", chain.from_iterable(map(self.__getitem__, self.stretches.findall(self.model.normalize(text)))))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``. Bytes that are no valid text become U+FFFD,
        and the space that the encoder puts first is taken off."""
        text = b"".join(map(self.surface.__getitem__, ids))
        first = next((i for i in ids if self.surface[i]), None)
        return text[first in self.after_space:].decode(errors="mark_each_byte")


@lru_cache(maxsize=2)
def piece_model(model_file: str) -> PieceModel:
    """The model of a file, loaded once per Python worker."""
    return PieceModel(model_file)


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(text: str | Column, model_file: str) -> Column:
    """Ids of a text column with the end id last; a null text counts as empty."""
    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        model = piece_model(model_file)
        values, offsets = array("i"), array("i", [0])
        for t in texts:
            values.extend(model.encode(t.as_py() or ""))
            values.append(model.model.eos_id())
            offsets.append(len(values))
        return pa.ListArray.from_arrays(pa.array(np.frombuffer(offsets, dtype="int32")),
                                        pa.array(np.frombuffer(values, dtype="int32")))

    return ids_of(text)


def decode(ids: str | Column, model_file: str) -> Column:
    """Text of a column of id lists; null for null."""
    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        model = piece_model(model_file)
        return pa.array([None if row.values is None else model.decode(row.values.to_numpy().tolist()) for row in lists],
                        pa.string())

    return text_of(ids)


def tokenise(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs`` (doc_id, text).

    ``ids`` is the encoding of the whole text with the end id last, ``decoded``
    the text that the ids give back. Null and empty texts have the end id only
    and decode to an empty text; repeated rows each give a row; other columns
    are not looked at.
    """
    model_file = model_file or default_model()
    return (docs.select("doc_id", encode("text", model_file).alias("ids"))
            .select("doc_id", "ids", decode("ids", model_file).alias("decoded")))
