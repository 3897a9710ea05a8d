"""Words keep their integers when the memory for them is dropped."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import words
from triplake.llm.frames import WordTable


@pytest.mark.parametrize("limit", [0, 3, 40, 1000])
def test_dropping_the_memory_changes_nothing(limit):
    def encode(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return np.array([ord(c) for w in new for c in w], np.int64), np.array([len(w) for w in new], np.int64)

    table = WordTable(encode, limit=limit)
    for seed in range(30):
        text = [w + "," * (k % 3 == 0) for k, w in enumerate(words(seed, 20))]
        values, counts = table.expand(pa.array(text))
        assert counts.tolist() == [len(w) for w in text] and "".join(map(chr, values)) == "".join(text)
