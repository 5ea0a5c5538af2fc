"""What the driver receives from large tables, and what stays on disk."""

import tracemalloc

import numpy as np
import pyarrow as pa

from dockline.llm.tables import dense, kept, may_hold, membership
from dockline.llm.toxicity import _stem_counts
from tests.frames import shuffled_files


def test_cells_of_a_table_become_an_array(spark):
    cells = spark.createDataFrame([(3, 1 << 40), (0, -1)], "cell long, n long")
    assert dense(cells, 5).tolist() == [-1, 0, 0, 1 << 40, 0]
    assert dense(cells.limit(0), 2).tolist() == [0, 0]


def test_a_full_filter_reaches_the_driver_as_arrays_not_rows(spark):
    ids = spark.range(0, 200_000 * 32, 32)
    tracemalloc.start()
    try:
        cells = membership(ids).value
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert may_hold(cells, np.arange(0, 200_000 * 32, 32)).all() and not may_hold(cells, np.arange(1, 3200, 32)).any()
    assert most < 30e6


def test_a_kept_table_leaves_no_shuffled_rows_behind(spark):
    spark.range(10).repartition(2, "id").collect()
    before = shuffled_files(spark)
    rows = kept(spark.range(1000).repartition(3, "id"))
    assert not shuffled_files(spark, besides=before)
    assert rows.count() == 1000


def test_counting_word_beginnings_takes_little_memory_however_many_texts_come_at_once():
    # Made-up texts of random letters, all with one word in common.
    letters = np.random.default_rng(1).integers(97, 123, (2000, 200, 9), dtype=np.uint8)
    letters[:, :, 8] = 32
    texts = pa.array(["shared " + row.tobytes().decode() for row in letters])
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    tracemalloc.start()
    try:
        shared = sum(max(part.column("texts").to_pylist()) for part in _stem_counts(None)([batch]))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert shared == 2000
    assert most < 50e6
