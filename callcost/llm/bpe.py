"""Byte-level BPE encoding and decoding of whole tables, by a table of distinct words.

BPE works on each word by itself, and a corpus repeats its words. So texts are split into words,
each distinct word is encoded once, and the ids are joined back:

1. documents are cut into *blocks* of some megabytes. A text becomes the numbers of its words in
   the block's list of distinct words;
2. the lists are shuffled in buckets of words, and every word is encoded once for all blocks;
3. the ids return to the blocks that asked and take the places of the numbers.

So what is shuffled are distinct words of blocks rather than every word of every text, as
compressed Arrow batches. If a lost executor makes Spark cut a block anew, its word list may
differ from what it asked for; it then encodes the words it has no answer for itself.

Decoding works the same way: the distinct ids of a block are joined with the table of pieces, whose
size is that of the vocabulary, and the pieces take the places of the ids.

Tokenizer files are those of the ``tokenizers`` library with a byte-level BPE model. Strings of
added tokens, such as ``<|endoftext|>``, are recognised inside texts, as the library does.

Defined results: a null or empty text has no ids and decodes to an empty text; repeated rows are
encoded each; columns other than the id and the text are not read.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from callcost.llm.packing import dealt_by, pack, unpack
from callcost.sources.tables import read_input

# Kinds of characters. Byte-level BPE splits a text where the kind changes.
LETTER, NUMBER, SPACE, OTHER = range(4)
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
# Packed rows of over half a megabyte are costly for the JVM's memory: it keeps each in regions of its own.
PART_BYTES = 1 << 19
BLOCK_BYTES = 10 << 20
DECODED_BYTES = 1 << 18
WORD_BUCKETS = 512
WORDS_AT_ONCE = 500_000
ENCODED_AT_ONCE = 5_000
WORD_SCHEMA = "bucket int, block long, packed binary"
PACKED_SCHEMA = "block long, packed binary"


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every character."""
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    kinds = np.full(len(characters), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, characters):
            kinds[run.start():run.end()] = kind
    return kinds


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _added_tokens(definition: str) -> re.Pattern | None:
    """A pattern of the added tokens."""
    added = sorted((t["content"] for t in json.loads(definition)["added_tokens"]), key=len, reverse=True)
    return re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizer file; other kinds than byte-level BPE are refused."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    parts = json.loads(definition)
    split = parts.get("pre_tokenizer") or {}
    plain = all(not t[k] for t in parts["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))
    if (parts["model"].get("type"), split.get("type")) != ("BPE", "ByteLevel") or parts.get("normalizer") \
            or split.get("add_prefix_space") or not split.get("use_regex", True) or not plain:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def _word_starts(chars: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Where words start in characters of several texts; ``breaks`` is true where a text starts and at the end."""
    kinds = _kinds()[chars]
    changes = kinds[1:] != kinds[:-1]
    starts = breaks.copy()
    starts[1:-1] |= changes
    # The last blank before a word is its own word, or part of the next one if it is a plain space.
    after = np.flatnonzero(changes & (kinds[:-1] == SPACE) & ~breaks[1:-1]) + 1
    starts[after - 1] = True
    starts[after] = chars[after - 1] != ord(" ")
    # English endings such as 'll are words of their own, unless the apostrophe already belongs to a word.
    quotes = np.flatnonzero(chars == ord("'"))
    quotes = quotes[starts[quotes]]
    for ending in ENDINGS:
        found = quotes[quotes + len(ending) < len(chars)]
        for k, letter in enumerate(ending, 1):
            found = found[(chars[found + k] == ord(letter)) & ~breaks[found + k]]
        starts[found + 1] = False
        starts[found + len(ending) + 1] = True
    return starts


def words_of(texts: list[str | None], added: re.Pattern | None = None) -> pa.ListArray:
    """The words of each text, blanks included, so that they join to the text again."""
    parts, whole, first = [], [], []
    for text in texts:
        first.append(len(parts))
        if text and added is not None and added.search(text):
            split = added.split(text)
            whole += range(len(parts) + 1, len(parts) + len(split), 2)
            parts += split
        else:
            parts.append(text or "")
    joined = "".join(parts)
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([0, *map(len, parts)])
    if not len(chars):
        return pa.ListArray.from_arrays(pa.array(np.zeros(len(texts) + 1), pa.int32()), pa.array([], pa.string()))
    breaks = np.zeros(len(chars) + 1, bool)
    breaks[ends] = True
    starts = _word_starts(chars, breaks)
    for k in whole:
        starts[ends[k] + 1:ends[k + 1]] = False
    data = joined.encode()
    at = np.flatnonzero(starts)
    offsets = at
    if len(data) > len(chars):
        widths = 1 + (chars > 0x7F).astype(np.uint8) + (chars > 0x7FF) + (chars > 0xFFFF)
        offsets = np.concatenate(([0], np.cumsum(widths, dtype=np.int64)))[at]
    words = pa.Array.from_buffers(
        pa.string(), len(at) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, ends[[*first, len(parts)]]), pa.int32()), words)


def split_words(text: str, added: re.Pattern | None = None) -> list[str]:
    """The words of one text."""
    return words_of([text], added)[0].as_py()


def _encode(tokenizer: Tokenizer, words: pa.StringArray) -> pa.ListArray:
    # An encoding takes a hundred times the memory of its ids, so few are held at once.
    parts = [words.slice(at, ENCODED_AT_ONCE).to_pylist() for at in range(0, len(words), ENCODED_AT_ONCE)]
    return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(
        pa.array([e.ids for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)], pa.list_(pa.int32())) for part in parts)])


def _packed_row(block: int, batch: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([pack(batch)], pa.binary())], ["block", "packed"])


def _numbered_words(definition: str):
    """Turns ``(doc_id, text)`` into packed ``(doc_id, low, high)`` and a packed ``(word)`` per block."""
    added = _added_tokens(definition)

    def numbered(block: int, parts: list[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.RecordBatch]:
        """Numbers the words of a block's parts by one list of distinct words."""
        words = pa.chunked_array([p[2] for p in parts], pa.dictionary(pa.int32(), pa.string())).unify_dictionaries()
        for (ids, offsets, _), coded in zip(parts, words.chunks):
            numbers = coded.indices.to_numpy()
            # Halves of numbers compress better: the upper ones hardly vary.
            halves = [pa.ListArray.from_arrays(offsets, pa.array(half.astype(np.uint16))) for half in (numbers & 0xFFFF, numbers >> 16)]
            yield _packed_row(block, pa.RecordBatch.from_arrays([ids, *halves], ["doc_id", "low", "high"]))
        distinct = words.chunk(0).dictionary if parts else pa.array([], pa.string())
        yield _packed_row(block, pa.table({"word": distinct}))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, parts = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            # A batch may hold many long texts, and splitting takes several times their size.
            count = max(1, len(batch) * PART_BYTES // max(1, batch.nbytes))
            for at in range(0, len(batch), count):
                part = batch.slice(at, count)
                lists = words_of(part.column(1).to_pylist(), added)
                parts.append((part.column(0), lists.offsets, lists.values.dictionary_encode()))
                held += part.nbytes
                if held > BLOCK_BYTES:
                    yield from numbered(block, parts)
                    block, held, parts = block + 1, 0, []
        yield from numbered(block, parts)
        parts = []
        pa.default_memory_pool().release_unused()

    return number


def _in_buckets(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, list[pa.RecordBatch]]:
    """Deals distinct words into buckets by hash: their order, the buckets that have any, and the list of each."""
    buckets = np.array([crc32(w) % WORD_BUCKETS for w in words.cast(pa.binary()).to_pylist()], np.int32)
    order = np.argsort(buckets, kind="stable")
    found, cuts = np.unique(buckets[order], return_index=True)
    dealt = pa.RecordBatch.from_arrays([words.take(pa.array(order))], ["word"])
    return order, found, [dealt.slice(a, b - a) for a, b in zip(cuts, [*cuts[1:], len(words)])]


def _asked_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each block in buckets, so that equal words of all blocks meet."""
    for batch in batches:
        for block, packed in zip(batch.column(0), batch.column(1)):
            for words in unpack([packed]):
                if words.schema.names == ["word"]:
                    _, found, lists = _in_buckets(words.column(0))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found, pa.int32()), pa.array([block.as_py()] * len(lists), pa.int64()),
                         pa.array([pack(part) for part in lists], pa.binary())], ["bucket", "block", "packed"])


def _name(words: pa.Array) -> bytes:
    """Tells lists of words apart."""
    return blake2b("\0".join(f"{len(w)} {w}" for w in words.to_pylist()).encode(), digest_size=16).digest()


def _answers(definition: str):
    """Reads ``(bucket, block, packed)`` by bucket, encodes equal words once and packs the ids of each list under its name."""
    def answer(blocks: list[int], lists: list[pa.Array]) -> pa.RecordBatch:
        coded = pa.concat_arrays(lists).dictionary_encode()
        ids = _encode(_tokenizer(definition), coded.dictionary)
        cuts = np.cumsum([0, *map(len, lists)]).tolist()
        packed = [
            pack(pa.table({"name": pa.array([_name(words)]), "ids": pa.ListArray.from_arrays(
                pa.array([0, len(words)], pa.int32()), ids.take(coded.indices.slice(at, len(words))))}))
            for at, words in zip(cuts, lists)]
        return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(packed, pa.binary())], ["block", "packed"])

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, lists, held = [], [], 0
        for batch in batches:
            for block, packed in zip(batch.column(1).to_pylist(), batch.column(2)):
                blocks.append(block)
                lists += [words.column(0) for words in unpack([packed])]
                held += len(lists[-1])
                if held > WORDS_AT_ONCE:
                    yield answer(blocks, lists)
                    blocks, lists, held = [], [], 0
        if lists:
            yield answer(blocks, lists)
        blocks, lists = [], []
        # The process stays, idle, while other tasks of the machine need the memory.
        pa.default_memory_pool().release_unused()

    return answers


def _placed_ids(definition: str, schema: pa.Schema):
    """Puts the ids of a block's words in the places of their numbers."""
    def ids_of(words: pa.Array, answers: pa.Table) -> pa.ListArray:
        known = {a.column(0)[0].as_py(): a.column(1).flatten() for a in unpack(answers["packed"])}
        order, _, lists = _in_buckets(words)
        ids = [pa.array([], pa.list_(pa.int32()))]
        for part in lists:
            found = known.get(_name(part.column(0)))
            ids.append(_encode(_tokenizer(definition), part.column(0)) if found is None else found)
        places = np.empty(len(order), np.int64)
        places[order] = np.arange(len(order))
        return pa.concat_arrays(ids).take(pa.array(places))

    def place(block: pa.Table, answers: pa.Table) -> pa.Table:
        words = [b.column(0) for b in unpack(block["packed"]) if b.schema.names == ["word"]]
        ids = ids_of(pa.concat_arrays(words or [pa.array([], pa.string())]), answers)
        pa.default_memory_pool().release_unused()
        out = []
        for batch in unpack(block["packed"]):
            if batch.schema.names != ["word"]:
                low, high = (batch.column(k).flatten().to_numpy().astype(np.int32) for k in (1, 2))
                taken = ids.take(pa.array(low + (high << 16)))
                offsets = taken.offsets.take(batch.column(1).offsets)
                tokens = pa.ListArray.from_arrays(offsets, taken.flatten())
                out.append(pa.RecordBatch.from_arrays([batch.column(0), tokens.cast(schema.field(1).type)], schema=schema))
        return pa.Table.from_batches(out, schema)

    return place


def encode(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, ids)``: the token ids of every text."""
    from pyspark.sql.pandas.types import to_arrow_schema

    definition = read_tokenizer(tokenizer_file)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    result = rows.select("doc_id", F.array().cast("array<int>").alias("ids")).schema
    # Both uses of the blocks read the same shuffle, so every text is split once.
    blocks = dealt_by(rows.mapInArrow(_numbered_words(definition), PACKED_SCHEMA), "block")
    asked = blocks.mapInArrow(_asked_words, WORD_SCHEMA)
    answers = dealt_by(asked, "bucket").sortWithinPartitions("bucket").mapInArrow(_answers(definition), PACKED_SCHEMA)
    place = _placed_ids(definition, to_arrow_schema(result))
    return blocks.groupBy("block").cogroup(dealt_by(answers, "block").groupBy("block")).applyInArrow(place, result)


def piece_table(spark: SparkSession, tokenizer_file: str) -> DataFrame:
    """``(id, piece)``: the bytes that every id of the vocabulary stands for."""
    letters = ByteLevel.alphabet()
    plain = [b for b in range(256) if chr(b) in letters and (33 <= b <= 126 or 161 <= b)]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    parts = json.loads(read_tokenizer(tokenizer_file))
    pieces = {i: bytes(byte[c] for c in piece) for piece, i in parts["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
    return spark.createDataFrame(pa.table({"id": pa.array(pieces.keys(), pa.int32()), "piece": pa.array(pieces.values(), pa.binary())}))


def _asked_ids(ids: str):
    """Turns rows into ``(id, packed)``: the distinct ids of a block, one each, and after them the packed block."""
    def block(rows: pa.RecordBatch) -> pa.RecordBatch:
        asked = pc.unique(rows.column(ids).flatten())
        packed = pa.array([pack(rows, compressed=False)], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays([asked, pa.nulls(1, pa.int32())]), pa.concat_arrays([pa.nulls(len(asked), pa.binary()), packed])], ["id", "packed"])

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Several processes and Spark hold a block at once, so it is kept small.
            count = max(1, len(batch) * DECODED_BYTES // max(1, batch.nbytes))
            for at in range(0, len(batch), count):
                yield block(batch.slice(at, count))

    return asked


def _joined_pieces(ids: str, schema: pa.Schema):
    """Reads ``(id, piece, packed)`` in order and puts the pieces of each block in the places of its ids."""
    def texts(lists: pa.ListArray, known: pa.Array, pieces: pa.Array) -> pa.Array:
        lists = lists.fill_null([])
        at = pc.index_in(lists.flatten(), known)
        if at.null_count:
            raise ValueError("a block came before the pieces of its ids")
        offsets = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64)))
        joined = pc.binary_join(pa.LargeListArray.from_arrays(offsets, pieces.take(at)), pa.scalar(b"", pa.large_binary()))
        try:
            return joined.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.large_string())

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            at = 0
            for end in np.flatnonzero(batch.column(2).is_valid().to_numpy(zero_copy_only=False)).tolist():
                answers = pa.Table.from_batches([*held, batch.slice(at, end - at)]).combine_chunks()
                known = pa.concat_arrays(answers["id"].chunks or [pa.array([], pa.int32())])
                pieces = pa.concat_arrays(answers["piece"].chunks or [pa.array([], pa.binary())]).cast(pa.large_binary()).fill_null(b"")
                for rows in unpack(batch.column(2).slice(end, 1)):
                    text = texts(rows.column(ids), known, pieces).cast(schema.field(len(schema) - 1).type)
                    yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in rows.schema.names if n != ids), text], schema=schema)
                held, at = [], end + 1
            held.append(batch.slice(at))

    return joined


def decode(encoded: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """The texts that lists of ids stand for, after the other columns; bytes that aren't UTF-8 become U+FFFD.

    A column that is called as the texts are to be is left out.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    encoded = encoded.drop(text)
    result = encoded.drop(ids).withColumn(text, F.lit("")).schema
    # The vocabulary bounds the table of pieces. A broadcast join keeps the order of the rows, so a
    # block meets the pieces of its ids without a shuffle.
    pieces = F.broadcast(piece_table(encoded.sparkSession, tokenizer_file))
    return encoded.mapInArrow(_asked_ids(ids), "id int, packed binary").join(pieces, "id", "left").select("id", "piece", "packed").mapInArrow(
        _joined_pieces(ids, to_arrow_schema(result)), result)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names, unless given.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(encode(read_input(spark, tables_dir, "documents"), path), path)


def token_digests(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of encoded documents."""
    digests = encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), "ids")
    return decode(digests, tokenizer_file).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
