"""Pack tokenised documents into training sequences of balanced attention cost.

Every task packs the documents it reads, in groups of a few million tokens,
so nothing is shuffled and memory is bounded. Documents longer than a sequence
fill whole sequences first. The rests go, longest first, to the sequence that
costs least so far (a linear plus a quadratic term for each piece) and still has room;
a rest that fits nowhere is cut over the room that is left. What remains of a
group fills sequences whose lengths are powers of two, which need no padding.

Null and empty texts are documents of one token, the end mark. Repeated ids
are packed row by row, and so are rows without an id, whose pieces have a null id.
An empty table gives no pieces.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.frames import LETTER, WordTable, slices, words_of

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@functools.lru_cache(maxsize=2)
def word_tokens(tokenizer: str) -> WordTable:
    """Token ids per word for a tokenizer file that marks word ends and never joins text across white space."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task's own cores are busy already
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer)
    names = model.get_vocab()
    closes = np.zeros(max(names.values()) + 1, bool)
    closes[[i for name, i in names.items() if name.endswith("</w>")]] = True

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words of plain letters are one unit each. They are encoded as one text, which is much faster, and told apart by the word-end marks."""
        column = pa.array(words, pa.string())
        plain = np.asarray(pc.match_substring_regex(column, f"^{LETTER}+$"))
        simple, rest = np.flatnonzero(plain), np.flatnonzero(~plain)
        found = model.encode_batch_fast([" ".join(words[i] for i in simple[k : k + 1000]) for k in range(0, len(simple), 1000)], add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in found)])
        lengths = np.zeros(len(words), np.int64)
        lengths[simple] = np.diff(np.flatnonzero(closes[ids]) + 1, prepend=0)
        others = [e.ids for e in model.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)]
        lengths[rest] = [len(x) for x in others]
        values, is_simple = np.zeros(lengths.sum(), np.uint32), np.repeat(plain, lengths)
        values[is_simple] = ids
        values[~is_simple] = [i for x in others for i in x]
        return values, lengths

    def folded(words: pa.Array) -> pa.Array:
        """The tokenizer reads capitals as small letters, except in the names of its special tokens."""
        return pc.if_else(pc.match_substring(words, "<|"), words, pc.ascii_lower(words))

    return WordTable(encode, np.uint32, folded)


def assign(lengths: np.ndarray, capacity: int, linear: float, quadratic: float) -> np.ndarray:
    """Cut and place documents: rows of (document, start, length, sequence, offset), in document order."""
    pieces: list[tuple[int, int, int, int, int]] = []
    sequences = 0
    for doc in np.flatnonzero(lengths >= capacity).tolist():
        for start in range(0, int(lengths[doc]) // capacity * capacity, capacity):
            pieces.append((doc, start, capacity, sequences, 0))
            sequences += 1
    rests = lengths % capacity
    left = int(rests.sum())
    sizes = [capacity] * (left // capacity) + [1 << b for b in range(capacity.bit_length(), -1, -1) if left % capacity >> b & 1]
    room, cost = np.array(sizes, np.int64), np.zeros(len(sizes))
    for doc in np.argsort(-rests, kind="stable").tolist():
        start, rest = int(lengths[doc] - rests[doc]), int(rests[doc])
        while rest:
            open_ = room >= rest
            best = int(np.where(open_ if open_.any() else room > 0, cost, np.inf).argmin())
            size = min(rest, int(room[best]))
            pieces.append((doc, start, size, sequences + best, sizes[best] - int(room[best])))
            room[best] -= size
            cost[best] += linear * size + quadratic * size * size
            start, rest = start + size, rest - size
    out = np.array(pieces, np.int64).reshape(-1, 5)
    return out[np.lexsort((out[:, 1], out[:, 0]))]


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 2,
    capacity: int = 4096,
    linear: float = 1.0,
    quadratic: float = 1 / 1024,
    group_tokens: int = 4_000_000,
) -> DataFrame:
    """One row per piece: whose it is, where it starts there, its token ids, and its place in a sequence.

    ``ids`` holds little-endian unsigned 32-bit integers. A document's ids are
    those of its text followed by ``end_id``. ``tokenizer`` is a file that every executor can open.
    """

    def packed(group: list[tuple[pa.Array, np.ndarray, np.ndarray]], first: int) -> tuple[pa.RecordBatch, int]:
        doc_ids = pa.concat_arrays([x for x, _, _ in group])
        lengths, ids = (np.concatenate(x) for x in list(zip(*group))[1:])
        doc, start, length, sequence, offset = assign(lengths, capacity, linear, quadratic).T
        ends = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
        binary = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
        columns = [doc_ids.take(pa.array(doc)), start, length, binary, lengths[doc], first + sequence, offset]
        names = [x.split()[0] for x in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names), first + int(sequence.max()) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, group, held = word_tokens(tokenizer), [], 0
        following = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in slices(batch.column("text"), 8 << 20):
                part = batch.slice(a, b - a)
                words, bounds = words_of(part.column("text"))
                ids, counts = table.expand(words)
                ends = np.concatenate([[0], np.cumsum(counts)])[bounds[1:]]
                group.append((part.column("doc_id"), np.diff(ends, prepend=0) + 1, np.insert(ids, ends, end_id)))
                held += len(group[-1][2])
                if held >= group_tokens:
                    out, following = packed(group, following)
                    group, held = [], 0
                    yield out
        if group:
            yield packed(group, following)[0]

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
