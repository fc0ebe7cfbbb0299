"""What a task holds of its texts at a time is bounded, however many bytes a batch of rows has."""

import os
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from spreadlens.llm import language, sentencepieces
from spreadlens.llm.common import sliced

LARGE = pa.record_batch({"id": pa.array(range(2000)), "text": pa.array([f"{i:05}" * 2000 for i in range(2000)])})


def task_of(monkeypatch, documents, operator):
    """The function that Spark would run on the batches of each task."""
    monkeypatch.setattr(type(documents), "mapInArrow", lambda self, run, schema: run)
    return operator(documents)


def test_slices_hold_all_rows_in_order():
    texts = [None, "", "é" * 5, "a" * 30, "b", None, "c" * 9, ""]
    batches = [pa.record_batch({"text": pa.array(own, pa.string())}) for own in (texts, [], [None, None])]
    assert [part.column(0).to_pylist() for part in sliced(iter(batches), 0, 10)] == \
        [[None, "", "é" * 5], ["a" * 30], ["b", None, "c" * 9, ""], [None, None]]


def test_encoding_holds_few_texts_at_a_time(spark, monkeypatch):
    lengths = lambda texts: (np.array([len(t) for t in texts]), np.ones(len(texts), np.int64))
    monkeypatch.setattr(sentencepieces, "segmenter", lambda model: SimpleNamespace(encode=lengths))
    documents = spark.createDataFrame([], "id long, text string")
    run = task_of(monkeypatch, documents, lambda rows: sentencepieces.encode(rows, "id", "text", os.devnull))
    tracemalloc.start()
    rows = sum(answer.num_rows for answer in run(iter([LARGE])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 2000 and peak < 5e6 < LARGE.nbytes / 3


def test_accepted_texts_come_back_in_small_batches(spark, monkeypatch):
    model = SimpleNamespace(identify=lambda texts: (None, None, [t.startswith("00000") for t in texts]))
    run = task_of(monkeypatch, spark.createDataFrame([], "id long, text string"), lambda rows: language.accepted(rows, "text", model))
    answers = list(run(iter([LARGE.append_column("lower", LARGE.column(1))])))
    assert [i for answer in answers for i in answer.column(0).to_pylist()] == list(range(1, 2000))
    assert max(answer.nbytes for answer in answers) < 2e6
