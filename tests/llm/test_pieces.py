"""The prefix-table encoder against the SentencePiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from shopledger.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoding_and_decoding_match_the_library(model_file):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model_file)
    vocabulary = pieces.Vocabulary(model_file)
    encoder, decoder = pieces.Encoder(vocabulary), pieces.Decoder(vocabulary)
    draw = random.Random(3)
    texts = ["", " ", "the the the", "a" * 3000, " " * 77 + "x", "日本語 ▁ text\n\t\x00 naïve 😀"]
    texts += ["".join(draw.choices(" ▁ ab theérn,.0日😀\n", k=draw.randrange(50))) for _ in range(500)]
    for text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        packed = encoder.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids, repr(text)
        assert decoder.decode(packed) == library.decode(ids)
    for _ in range(300):
        ids = [draw.randrange(1, 400) for _ in range(6)]
        assert decoder.decode(pieces.pack(ids)) == library.decode(ids)


def test_pieces_stay_apart_as_in_plain_merging(model_file):
    encoder = pieces.Encoder(pieces.Vocabulary(model_file))
    words = [x for x in encoder.pieces if set(x) <= set("aehnrst")]
    draw = random.Random(5)
    merges = []
    plain, encoder.compatible.merge = encoder.merge, lambda text, least: merges.append(text) or encoder.merge(text, least)
    pairs = [tuple(draw.choices(words, k=2)) for _ in range(5000)]
    assert [encoder.compatible[p] for p in pairs] == [plain("".join(p)) == list(p) for p in pairs]
    assert set(merges) <= set(words)  # pairs are decided without merging them


def test_columns_take_nulls_and_empty_tables(spark, model_file):
    vocabulary = pieces.Vocabulary(model_file)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "two words")], "doc_id long, text string")
    encoded = docs.select("doc_id", pieces.encode(docs.text, vocabulary).alias("ids"))
    rows = encoded.select("doc_id", pieces.count(encoded.ids), pieces.decode(encoded.ids, vocabulary)).collect()
    assert [tuple(r) for r in rows[:2]] == [(1, 2, ""), (2, 2, "")] and rows[2][2] == "two words"
    assert docs.where("false").select(pieces.encode(docs.text, vocabulary)).count() == 0
