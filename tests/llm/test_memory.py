"""Tests that workers release memory between tasks."""

import gc
import weakref

import pyarrow as pa

import corpus_pipeline
from yieldloom.llm import memory


class CyclicCache:
    def __init__(self):
        self.owner = self


def test_collects_stale_cycles_and_releases_memory_before_and_after_task(monkeypatch):
    events = []
    monkeypatch.setattr(
        memory, "release_freed_memory", lambda: events.append("released")
    )
    cache = CyclicCache()
    cache_ref = weakref.ref(cache)
    gc.collect()
    del cache

    def task(batches):
        events.append(cache_ref())
        yield from batches

    assert list(memory.tidy(task)(iter([1, 2]))) == [1, 2]
    assert events == ["released", None, "released"]


def test_pipeline_limits_arrow_batch_size_and_restores_config(
    spark, data_dir, settings, monkeypatch
):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(0, 1000, 1, 1).selectExpr("repeat('x', 10000) AS text")
    batch_sizes_df = texts_df.mapInArrow(get_batch_sizes, "bytes long")
    monkeypatch.setattr(corpus_pipeline, "toxicity_model", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "drop_toxic", lambda *_: batch_sizes_df)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    settings("spark.sql.execution.arrow.maxBytesPerBatch", "32m")

    batch_sizes = [row.bytes for row in corpus_pipeline.run(spark, data_dir).collect()]
    assert sum(batch_sizes) >= 10**7 and max(batch_sizes) < 3 << 20
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "32m"
