"""Encode text to SentencePiece ids and back.

An Aho-Corasick automaton over the model's pieces reads a text once. At each
position its output links give every piece that ends there, and the best way
to reach the position is kept. For unigram models the best way has the highest
sum of scores. For merge-based (BPE) models it is the piece that merging would leave
beside the piece before it: a sequence of pieces is the result of merging
exactly when each neighbouring pair is, so this choice gives the ids that
merging the whole text gives.

Characters without a piece become byte pieces. Null texts give null, empty
texts an empty list. The model must keep text as it is (identity
normalisation) and have byte pieces.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.llm.frames import CLOSING, LETTER, WordTable, slices

SPACE = "▁"


class PieceModel:
    def __init__(self, content: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(content)
        rules = proto.normalizer_spec
        if rules.name != "identity" or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that keep text as it is and add a leading space are supported")
        if not proto.trainer_spec.byte_fallback:
            raise ValueError("only models with byte pieces are supported")
        kind = proto.SentencePiece
        self.merges = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)}
        self.scores = {p.piece: p.score for p in proto.pieces if p.piece in self.ids}
        self.unknown = min(self.scores.values()) - 10
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kind.BYTE}
        self.surfaces = [b"" if p.type == kind.CONTROL else p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
        for value, i in self.bytes.items():
            self.surfaces[i] = bytes([value])
        self.characters = {p for p in self.ids if len(p) == 1}
        self.unpieced = re.compile("[^" + "".join(map(re.escape, sorted(self.characters))) + "]", re.DOTALL)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        if any(re.search(rf"[^{SPACE}]{SPACE}|{LETTER}[{CLOSING}]", p) for p in self.ids):
            raise ValueError("a piece reaches over the start of a word or into its closing punctuation")
        # No piece joins these characters to others, so a text may be cut around them.
        inner = {c for p in self.ids if len(p) > 1 for c in p}
        self.cuts = re.compile("([" + "".join(re.escape(c) for c in "\n\r\t" if c not in inner) + "])")
        self.together = functools.lru_cache(maxsize=1 << 19)(self._together)

    def _together(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces leaves these two (an empty ``left`` stands for the start)."""
        parts = list(left + right)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts == [x for x in (left, right) if x]

    def segment(self, text: str) -> list[str]:
        """The pieces of a text in which spaces are written as ``SPACE``."""
        last = [""] * (len(text) + 1)  # the last piece on the best way to each position
        if not self.characters.issuperset(text):
            for found in self.unpieced.finditer(text):
                last[found.end()] = found.group()
        self._merged(text, last) if self.merges else self._likeliest(text, last)
        out, end = [], len(text)
        while end:
            piece = last[end]
            out.append(piece)
            end -= len(piece)
        return out[::-1]

    def _merged(self, text: str, last: list[str]) -> None:
        together = self.together
        for end, (piece, size) in self.automaton.iter(text):
            if not last[end + 1] and together(last[end + 1 - size], piece):
                last[end + 1] = piece

    def _likeliest(self, text: str, last: list[str]) -> None:
        total, reached = [0.0] + [-np.inf] * len(text), 0
        for end, (piece, size) in self.automaton.iter(text):
            for k in range(reached + 1, end + 2 - size):
                if total[k] == -np.inf:  # no piece ends here: a character of byte pieces does
                    total[k] = total[k - 1] + self.unknown
            reached = max(reached, end + 1 - size)
            if (score := total[end + 1 - size] + self.scores[piece]) > total[end + 1]:
                last[end + 1], total[end + 1] = piece, score

    def encode_word(self, word: str) -> list[int]:
        """Ids of a part of a text that no piece reaches out of; its spaces are written as ``SPACE``."""
        ids: list[int] = []
        for part in self.cuts.split(word):
            for piece in self.segment(part):
                if piece in self.ids:
                    ids.append(self.ids[piece])
                else:
                    ids += [self.bytes[b] for b in piece.encode()]
        return ids

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


@functools.lru_cache(maxsize=2)
def _loaded(path: str) -> tuple[PieceModel, WordTable]:
    with open(path, "rb") as file:
        model = PieceModel(file.read())

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [model.encode_word(w) for w in words]
        return np.array([i for x in ids for i in x], np.int32), np.array([len(x) for x in ids], np.int64)

    def spaced(words: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(SPACE, pc.replace_substring(words, " ", SPACE), "")

    return model, WordTable(encode, np.int32, spaced)


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut before the first space of each run of spaces, and each text's bounds in the cuts.

    A cut leaves out its first space, so that ordinary words come out bare. The model
    writes spaces as ``SPACE``, so that character counts as one.
    """
    lists = pc.split_pattern(pc.replace_substring(texts, SPACE, " "), " ")
    words, offsets = lists.flatten(), np.asarray(lists.offsets).astype(np.int64)
    offsets = offsets - offsets[0]
    empty = np.asarray(pc.binary_length(words)) == 0
    if not empty.any():
        return words, offsets
    last = np.zeros(len(words), bool)
    last[offsets[1:] - 1] = True
    blank = np.zeros(len(words), bool)
    blank[offsets[:-1][np.asarray(pc.binary_length(texts)) == 0]] = True
    keep = (~empty | last) & ~blank
    spaces = np.arange(len(words)) - np.maximum.accumulate(np.where(~empty, np.arange(len(words)) + 1, np.repeat(offsets[:-1], np.diff(offsets))))
    before = np.where(empty, spaces, 0)
    run = np.concatenate([[0], np.where(empty & ~last, before + 1, 0)[:-1]])
    odd = keep & (run > 0)
    longer = [" " * n + w for n, w in zip(run[odd].tolist(), words.filter(pa.array(odd)).to_pylist())]
    words = pc.replace_with_mask(words, pa.array(odd), pa.array(longer, words.type))
    return words.filter(pa.array(keep)), np.concatenate([[0], np.cumsum(keep)])[offsets]


def encode(text: Column, model: str) -> Column:
    """The ids of a text column, for a model file that every executor can open."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        table, parts = _loaded(model)[1], []
        for a, b in slices(texts, 8 << 20):
            words, bounds = spaced_words(pc.fill_null(texts.slice(a, b - a), ""))
            values, counts = table.expand(words)
            ends = np.concatenate([[0], np.cumsum(counts)])[bounds].astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(values)))
        out = pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
        return pc.if_else(pc.is_valid(texts), out, pa.scalar(None, out.type))

    return ids(text)


def decode(ids: Column, model: str) -> Column:
    """The text of a column of ids."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        pieces = _loaded(model)[0]
        return pa.array([None if x is None else pieces.decode(x) for x in _lists(lists)], pa.string())

    return text(ids)


def _lists(lists: pa.Array):
    """The lists of an array as Python lists of numbers, one at a time."""
    values, offsets = lists.values.to_numpy(zero_copy_only=False), np.asarray(lists.offsets).tolist()
    for valid, a, b in zip(lists.is_valid().to_pylist(), offsets, offsets[1:]):
        yield values[a:b].tolist() if valid else None
