"""Helpers shared by the text operators: column names that clash with nothing, scratch tables, word columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from triplake.session import checkpoint_dir


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    name = f"_{base}"
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then read files that every executor sees, so nothing is
    computed twice and a lost executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: A letter before closing punctuation: no tokenizer used here joins the two.
CLOSING = ".,;:!?"
LETTER = "[a-zA-ZÀ-ÖØ-öø-ÿ]"


def _runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]`` end to end."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


class WordTable:
    """Integers for words: each distinct word is worked out once and remembered.

    Closing punctuation is worked out apart from its word, so that a word is
    the same one before a comma. ``encode`` maps a list of new words to their
    integers end to end and the count for each; ``fold`` may first map the
    distinct words to fewer forms. The memory is dropped when it holds more
    than ``limit`` words, which bounds a long-running worker.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        dtype=np.int64,
        fold: Callable[[pa.Array], pa.Array] = lambda words: words,
        limit: int = 1_000_000,
    ):
        self.encode, self.dtype, self.fold, self.limit = encode, dtype, fold, limit
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.values = np.zeros(1 << 16, self.dtype)
        self.starts = np.zeros(1 << 14, np.int64)
        self.lengths = np.zeros(1 << 14, np.int64)
        self.used = 0

    @staticmethod
    def _grown(array: np.ndarray, size: int) -> np.ndarray:
        if size <= len(array):
            return array
        out = np.zeros(max(size, 2 * len(array)), array.dtype)
        out[: len(array)] = array
        return out

    def _learn(self, words: list[str]) -> None:
        values, lengths = self.encode(words)
        first, total = len(self.known), int(lengths.sum())
        self.values = self._grown(self.values, self.used + total)
        self.starts = self._grown(self.starts, first + len(words))
        self.lengths = self._grown(self.lengths, first + len(words))
        self.values[self.used : self.used + total] = values
        self.starts[first : first + len(words)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first : first + len(words)] = lengths
        self.used += total
        self.known.update(zip(words, range(first, first + len(words))))

    def _rows(self, words: pa.Array) -> np.ndarray:
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        return np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[np.asarray(coded.indices)]

    def expand(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The integers of all ``words`` end to end, and how many each word has."""
        # Only here: the rows of words and of their endings must lie in the same memory.
        if len(self.known) > self.limit:
            self._clear()
        coded = words.dictionary_encode()
        cores = pc.utf8_rtrim(coded.dictionary, characters=CLOSING)
        closed = pc.and_(pc.match_substring_regex(cores, f"{LETTER}$"), pc.not_equal(cores, coded.dictionary))
        endings = pc.if_else(closed, pc.replace_substring_regex(coded.dictionary, f"(?s)^.*[^{CLOSING}]", ""), "")
        cores = self.fold(pc.if_else(closed, cores, coded.dictionary))
        rows = np.column_stack([self._rows(cores), self._rows(endings)]).ravel()
        pool, counts = _runs(self.values, self.starts[rows], self.lengths[rows]), self.lengths[rows].reshape(-1, 2).sum(axis=1)
        at = np.asarray(coded.indices)
        return _runs(pool, (np.cumsum(counts) - counts)[at], counts[at]), counts[at]


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts (split at ASCII white space) and each text's bounds in them.

    A null text has no words. An edge of white space gives an empty word there.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    return lists.flatten(), np.asarray(lists.offsets).astype(np.int64) - lists.offsets[0].as_py()


def slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterable[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text each, so that a batch of long texts stays small in memory, and of at most 65,536 rows."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and (held + size > max_bytes or i - start == 1 << 16):
            yield start, i
            start, held = i, 0
        held += size + 1
    if len(sizes) > start:
        yield start, len(sizes)
