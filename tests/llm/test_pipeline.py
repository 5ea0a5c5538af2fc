"""The stages from documents to shards, with missing values, empty texts, repeated rows and clashing columns."""

import random

import pytest
from dockline.llm.decontamination import find_test_items
from dockline.llm.warc import read_archive
from dockline.session import new_work_dir
from tests.llm.texts import WORDS

ITEM = " ".join(WORDS[100:130])


def _rows():
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=60)) for _ in range(40)]
    texts += [texts[0], texts[1].upper(), f"{texts[2]} {ITEM} {texts[3]}", None, "", " ", "word"]
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, "x", "y", 1, 2.0) for i, text in enumerate(texts)]
    return [*rows, rows[4], (None, "a text without an id", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def corpus(spark):
    """A folder with made-up labels and test items, and documents whose columns are named like those used inside."""
    folder = new_work_dir(spark, "pipeline-test")
    insults = [(1000 + i, i % 2) for i in range(60)]
    spark.createDataFrame(insults, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (None, "x")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    names = "doc_id long, text string, lang string, source string, _key string, _source string, _row int, _features double"
    spark.createDataFrame(_rows(), names).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_texts_under_one_item_id_are_judged_apart(spark):
    a, b = WORDS[:30], WORDS[200:230]
    items = spark.createDataFrame([(1, " ".join(a)), (1, " ".join(b)), (2, " ".join(a)), (2, " ".join(a).upper())], "item_id long, text string")
    texts = [(0, " ".join(a[:17] + b[:17])), (1, " ".join(WORDS[50:90] + b))]
    got = find_test_items(spark.createDataFrame([*texts, (2, " ".join(a))], "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.found, r.item_size, r.share) for r in got} == {(1, 1, 26, 26, 1.0), (2, 1, 26, 26, 1.0), (2, 2, 26, 26, 1.0)}


def test_an_archive_with_headers_in_another_encoding_is_read(spark, tmp_path):
    content = "HTTP/1.1 200 OK\r\nX-Title: café\r\nContent-Length: 4\r\n\r\nbody".encode("latin-1")
    head = f"WARC/1.1\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: {len(content)}\r\n\r\n"
    (tmp_path / "one.warc").write_bytes(head.encode() + content + b"\r\n\r\n")
    assert [(r.record_type, bytes(r.payload)) for r in read_archive(spark, str(tmp_path)).collect()] == [("response", b"body")]
    (tmp_path / "one.warc").write_bytes(b"")
    assert read_archive(spark, str(tmp_path)).count() == 0
