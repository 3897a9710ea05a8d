"""Packing and SentencePiece ids equal what the tokenizer libraries give."""

from __future__ import annotations

import os
import zlib

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_texts, words
from triplake.llm import packing, pieces

TEXTS = {
    1: "Hello, World!  It's 2 o'clock <|endoftext|> Ünï ß.", 2: "a  b\n\nc\td ", 3: "日本語 テキスト🙂 é́", 4: " x" * 9000,
    5: "▁ literal ▁sign", 6: "Same text.", 7: "Same text.", 8: "aaaaaaaaaaaaaaa", 9: "x\u00a0y\u2003z", 10: "don't. we'll, 'tis?!",
}


def _texts():
    return TEXTS | odd_texts() | {100 + i: " ".join(words(i, 50 * i)) for i in range(60)}


def test_pieces_cover_every_document_and_fill_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts, model = _texts(), Tokenizer.from_file(path)
    rows = packing.piece_digests(packing.pack_documents(documents(spark, texts), path)).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(by_doc) == set(texts)
    for i, parts in by_doc.items():
        ids, at = model.encode(texts[i] or "", add_special_tokens=False).ids + [2], 0
        for r in sorted(parts, key=lambda r: r.start):
            assert r.start == at and r.length > 0 and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 4096 or end < 4096 and end & (end - 1) == 0
    assert packing.pack_documents(documents(spark, texts).limit(0), path).count() == 0


def test_rows_without_an_id_are_packed_too(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = documents(spark, {1: "one text", 2: "no id here", 3: None, 4: "x y " * 5000}).withColumn("doc_id", F.when(F.col("doc_id") == 1, 1))
    rows = packing.pack_documents(docs, path).collect()
    sizes = [len(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids) + 1 for t in ("no id here", "", "x y " * 5000)]
    assert sum(r.length for r in rows if r.doc_id is None) == sum(sizes)
    assert {r.doc_tokens for r in rows if r.doc_id is None} == set(sizes)
    assert {r.doc_id for r in rows} == {1, None}


def test_sentencepiece_ids_and_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts, library = _texts(), sentencepiece.SentencePieceProcessor(model_file=path)
    rows = documents(spark, texts).select("doc_id", pieces.encode(F.col("text"), path).alias("ids"))
    for r in rows.withColumn("back", pieces.decode(F.col("ids"), path)).collect():
        text = texts[r.doc_id]
        assert r.ids == (None if text is None else library.encode(text))
        assert r.back == (None if text is None else text.replace("▁", " "))


def test_unigram_models_take_the_likeliest_pieces():
    from sentencepiece import sentencepiece_model_pb2 as formats

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        proto = formats.ModelProto.FromString(file.read())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    content = proto.SerializeToString()
    model, library = pieces.PieceModel(content), sentencepiece.SentencePieceProcessor(model_proto=content)
    for word in ["hello", "internationalisation", "🙂x", "tokenizer", "a🙂🙂b"]:
        ids, theirs = model.encode_word("▁" + word), library.encode(word)
        score = [sum(library.get_score(i) for i in x if not library.is_byte(i)) for x in (ids, theirs)]
        assert library.decode(ids) == word and abs(score[0] - score[1]) < 1e-3
