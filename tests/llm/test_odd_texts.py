"""Very long runs and broken markup: right results in a time that grows with the text alone."""

from __future__ import annotations

import time
import tracemalloc

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from claimsmith.llm.blocks import DEEPEST, page_blocks
from claimsmith.llm.similarity import first_of_each_class
from claimsmith.llm.tokens import segment_tokenizer, vocabulary_path


@pytest.mark.parametrize("text", [" " * 2_000_000 + "a b", "a" + "\n" * 1_500_000 + "b", "x" * 300_000 + " y", " " * 1_200_000, "\t \n" * 400_000 + "end"])
def test_tokens_of_long_runs(text):
    tokenizer, column = segment_tokenizer(vocabulary_path()), pa.array(["before it", text, "after it"])
    want = [e.ids for e in Tokenizer.from_file(vocabulary_path()).encode_batch(column.to_pylist(), add_special_tokens=False)]
    assert [ids.tolist() for ids in tokenizer.ids(column)] == want
    assert tokenizer.counts(column).tolist() == [len(ids) for ids in want]


@pytest.mark.parametrize("filler, seen", [
    ("<a ", []), ("<div>", ["end"]), ("</b>", ["end"]), ("<!-- ", []), ("<svg ", []), ("<div></b>", ["end"]), ("<p><b>", ["end"]), ("<a '", []), ("< ", None), ("<?", []),
])
def test_a_megabyte_of_broken_markup(filler, seen):
    start = time.process_time()
    blocks = page_blocks("<p>start</p>" + filler * (1_000_000 // len(filler)) + "end")
    assert time.process_time() - start < 10
    assert blocks[0].text == "start"
    if seen is not None:
        assert [b.text for b in blocks[1:]] == seen
    assert max(len(b.path) for b in blocks) <= DEEPEST


def test_a_quote_that_never_ends_costs_one_tag():
    page = "<p title='a > b'>one</p><p title=\"x>two</p><p>three</p>" + "<i a='>'>four</i>"
    assert [b.text for b in page_blocks(page)][:3] == ["one", "two", "three"]
    start = time.process_time()
    page_blocks('<a ">" ' * 150_000 + '"')
    assert time.process_time() - start < 10


def test_columns_with_clashing_names_come_back_unchanged(spark):
    rows = [(1, "a b c d e f", 10, "x", "p"), (2, "a b c d e f", 20, "y", "q"), (3, "other words here", 30, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, _id long, _text_hash string, component string")
    assert sorted(tuple(r) for r in first_of_each_class(frame).collect()) == [rows[0], rows[2]]


def test_memory_for_tokenizing_does_not_grow_with_the_batch():
    tokenizer = segment_tokenizer(vocabulary_path())
    column = pa.array([" ".join(f"word{k * j % 5000}" for j in range(500)) for k in range(1200)])
    tracemalloc.start()
    try:
        texts = sum(1 for _ in tokenizer.ids(column))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert texts == len(column) and column.nbytes > 4 << 20
    assert peak < 100 << 20
