"""Every corpus query over a folder of small tables made up for these tests."""

from __future__ import annotations

import os
import random
import zlib

import pytest

from shopledger.llm import queries as Q

COLUMNS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, _score string, row string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string, site string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
WORDS = {"en": "the river runs past green hills while people walk home after work".split(), "de": "der Fluss fließt an grünen Hügeln vorbei und alle gehen nach Hause".split()}


def _rows():
    draw = random.Random(12)
    docs, labels = [], []
    for k in range(200):
        lang = ("en", "de")[k % 2]
        words = draw.choices(WORDS[lang], k=70)
        if k % 7 == 0:
            words[5] = "blockhead"
        docs.append((k, " ".join(words) + ".", lang, f"s{k % 3}", None, "own", "own"))
        labels.append((k, 1, int(k % 7 == 0)))
    docs += [(200, docs[1][1], "de", None, 1, None, None), (201, None, None, None, None, None, None), (202, "", "en", "s1", 0, None, None)]
    docs += [(203, "word " * 20_000, "en", "s1", None, None, None), (204, "!? 12", None, "s2", None, None, None)]
    pages = [(k, f"http://h/{k}", f"<article><p>Story {k % 4}</p></article>" if k % 5 else None, None) for k in range(30)]
    vectors = [(k, [draw.gauss(0, 1) for _ in range(4)] if k % 9 else None, k % 3 if k % 11 else None) for k in range(120)]
    return {"documents": docs, "labels": [*labels, (201, None, None), (999, 0, 1)], "pages": pages, "embeddings": vectors}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """A folder with odd rows and one whose tables are empty."""
    out = {}
    for name, rows in (("filled", _rows()), ("empty", dict.fromkeys(COLUMNS, []))):
        out[name] = str(tmp_path_factory.mktemp(name))
        for table, columns in COLUMNS.items():
            spark.createDataFrame(rows[table], columns).write.parquet(os.path.join(out[name], f"{table}.parquet"))
    return out


#: Columns that each query returns, and whether it has one row per document or page.
RESULTS = {
    "document_toxicity": ("doc_id long, held_out boolean, score double, predicted int", 205),
    "document_languages": ("doc_id long, held_out boolean, lang_pred string, score double", 205),
    "near_duplicate_groups": ("doc_id long, fingerprint string, component_id long", 205),
    "nearest_vectors": ("query_id long, rank int, vec_id long, score long", None),
    "archived_pages": ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long", 30),
    "document_tokens": ("doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", 205),
    "document_probabilities": ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double", 205),
    "mixed_documents": ("doc_id long, size long, source_size long, target double, taken long", 205),
    "document_fingerprints": ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double", 205),
    "page_texts": ("page_id long, url string, text string, n_chars long", 30),
    "document_quality": ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean", 205),
    "hard_negatives": ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long", None),
    "aligned_tokenizers": ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string", 205),
}


@pytest.mark.parametrize("name", RESULTS)
def test_query(spark, folders, name):
    columns, count = RESULTS[name]
    found = getattr(Q, name)(spark, folders["filled"])
    assert found.dtypes == spark.createDataFrame([], columns).dtypes
    rows = found.collect()
    assert len(rows) == count if count else rows
    assert getattr(Q, name)(spark, folders["empty"]).count() == 0
    if "held_out" in found.columns:
        kept_back = 1 if name == "document_probabilities" else 0
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == kept_back) for r in rows)
