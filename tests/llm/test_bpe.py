"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random
import sys
import tracemalloc
import unicodedata

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callcost.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(8)
    letters = [*"aAé'sß \n\t 1²٣_-.,<|  \x1c\x85", "<|endoftext|>", "'ll", "  ", "😀", "́", "中"]
    return [None, "", " ", "x", "<|endoftext|>", "a  <|endoftext|>  b", "word" * 3000] + [
        "".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(300)]


def test_every_character_is_split_as_the_library_does():
    tokenizer = Tokenizer.from_file(PATH)
    known = [chr(c) for c in range(sys.maxunicode + 1)
             if not 0xD800 <= c < 0xE000 and unicodedata.category(chr(c)) not in ("Cn", "Co")]
    differ = []
    for at in range(0, len(known), 1000):
        text = "".join(f"a{c}1{c}. " for c in known[at:at + 1000])
        spans = [s for _, s in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        if [text[a:b] for a, b in spans] != bpe.split_words(text):
            differ.append(at)
    assert not differ


def test_ids_and_texts_match_the_library(spark, monkeypatch):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, block int")
    docs = docs.repartition(3)
    tokenizer = Tokenizer.from_file(PATH)
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    encoded = bpe.encode(docs, PATH)
    got = {r.doc_id: (r.ids, r.text) for r in bpe.decode(encoded.withColumn("id", F.col("ids")), PATH).withColumnRenamed("id", "ids").collect()}
    assert {i: ids for i, (ids, _) in got.items()} == expected
    assert {i: text for i, (_, text) in got.items()} == {
        i: tokenizer.decode(ids, skip_special_tokens=False) for i, ids in expected.items()}


def test_ids_that_cut_characters_decode_as_in_the_library(spark, monkeypatch):
    tokenizer = Tokenizer.from_file(PATH)
    rng = random.Random(3)
    lists = [[rng.randrange(50257) for _ in range(20)] for _ in range(100)] + [[], None]
    rows = spark.createDataFrame([(i, ids) for i, ids in enumerate(lists)], "i long, ids array<int>")
    # Small batches and blocks, so that several share a task.
    monkeypatch.setattr(bpe, "DECODED_BYTES", 300)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r.i: r.text for r in bpe.decode(rows, PATH).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {i: tokenizer.decode(ids or [], skip_special_tokens=False) for i, ids in enumerate(lists)}


def test_large_batches_are_split_in_little_memory(monkeypatch):
    class Task:
        @staticmethod
        def get():
            return Task

        @staticmethod
        def partitionId():
            return 0

    monkeypatch.setattr(bpe, "TaskContext", Task)
    number = bpe._numbered_words(bpe.read_tokenizer(PATH))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(16)), "text": ["a word of 'em " * 50_000] * 16})
    list(number(iter([batch.slice(0, 1)])))
    tracemalloc.start()
    try:
        list(number(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # Words as Python strings would take over ten times the text.
    assert peak < 4 * batch.nbytes


def test_words_of_several_texts_stay_apart():
    texts = ["it's", None, "'s  x", "", " ", "'", "s<|endoftext|>'ll  <|endoftext|>", "l\n's '"]
    added = bpe._added_tokens(bpe.read_tokenizer(PATH))
    assert bpe.words_of(texts, added).to_pylist() == [
        ["it", "'s"], [], ["'s", " ", " x"], [], [" "], ["'"],
        ["s", "<|endoftext|>", "'ll", "  ", "<|endoftext|>"], ["l", "\n", "'s", " '"]]


def test_empty_table_and_other_tokenizers(spark):
    nothing = bpe.encode(spark.createDataFrame([], "doc_id long, text string"), PATH)
    assert nothing.count() == bpe.decode(nothing, PATH).count() == 0
    with pytest.raises(ValueError):
        bpe.read_tokenizer(PATH.replace("byte_bpe_50k", "word_bpe_49k"))
