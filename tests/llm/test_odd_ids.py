"""Missing and repeated ids: every row has a defined result of its own. All texts are made up for the test."""

from __future__ import annotations

import hashlib

from callcost.config import scratch_path, unique_name
from callcost.llm import boilerplate, chat, contamination, language, repeats, simhash, warc

SCHEMA = "doc_id long, text string, source string"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen"


def test_contamination_judges_every_row_by_its_text(spark):
    docs = spark.createDataFrame([(None, PASSAGE, "a"), (None, "clean", "a"), (7, f"x {PASSAGE}", "a"), (7, "clean too", "a"), (None, None, "a")], SCHEMA)
    items = spark.createDataFrame([("i", PASSAGE)], "item_id string, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit, r.contaminated) for r in contamination.contamination(docs, items).collect())
    assert got == [(0, 0, 0, False), (0, 1, 0, False), (0, 13, 13, True), (7, 2, 0, False), (7, 14, 13, True)]
    kept = contamination.without_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {"clean", "clean too", None}


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rows = [(3, "same words in here again", "a")] * 3 + [(None, "same words in here again", "b"), (None, "quite other words stand there", "c"),
                                                         (None, "quite other words stand there", "c"), (3, "a third text of its own", "d")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert kept.columns == ["doc_id", "text", "source"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({rows[0], rows[4], rows[6]}, key=str)


def test_repeated_passages_keep_rows_without_id(spark):
    text = PASSAGE * 2
    docs = spark.createDataFrame([(None, text, "a"), (1, text, "a"), (2, "short", "a"), (3, f"{text}!", "a"), (None, "own", "a")], SCHEMA)
    for batches in (1, 3):
        got = sorted((r.doc_id or 0, r.n_bytes, bytes(r.kept).decode()) for r in repeats.without_repeats(docs, batches=batches).collect())
        assert got == [(0, 3, "own"), (0, len(text), ""), (1, len(text), text), (2, 5, "short"), (3, len(text) + 1, "!")]


def test_pages_without_id_and_with_repeated_ones(spark):
    one, two = "a" * 200, "b" * 200
    pages = [(None, one), (5, one), (5, two), (3, one), (None, "c" * 200), (None, "c" * 200)]
    path = scratch_path(spark, unique_name("odd_archives"))
    warc.write_archives(spark.createDataFrame([(i, None, h) for i, h in pages], "page_id long, url string, html string"), path)
    found = [(r.record_id, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(spark, path).collect()]
    digest = {h: hashlib.sha256(h.encode()).hexdigest() for _, h in pages}
    wanted = [(None, digest[one], "revisit", "3"), ("5", digest[one], "revisit", "3"), ("5", digest[two], "response", None),
              ("3", digest[one], "response", None)] + [(None, digest["c" * 200], "response", None)] * 2
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_conversation_turns_without_id_are_one_conversation(spark):
    rows = [(None, 1, "assistant", "b"), (None, 0, "user", "a"), (4, 0, "assistant", "ccc")]
    made = chat.format_trees(chat.linear_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.conversation_digests(made).collect()} == {None: (2, 1), 4: (1, 3)}


def test_a_missing_site_is_no_empty_one(spark):
    docs = [(i, "shared\nown", str(i)) for i in range(8)] + [(None, "shared\nx", None), (None, "shared\ny", ""), (0, "shared\nz", "0")]
    got = boilerplate.remove_shared_lines(spark.createDataFrame(docs, SCHEMA), min_sites=10).collect()
    assert sum("shared" in r.text for r in got) == 1
    assert {r.text for r in got if r.doc_id is None} == {"x", "y"}
    fewer = boilerplate.remove_shared_lines(spark.createDataFrame(docs[:9], SCHEMA), min_sites=10).collect()
    assert all("shared" in r.text for r in fewer)


def test_languages_of_long_texts_only_are_learned(spark):
    # Without ids, no row is held out.
    rows = [(None, f"der hund und die katze {i}", "de") for i in range(20)]
    rows += [(None, "the cat and the dog with them " * (900 + i), "en") for i in range(4)]
    docs = spark.createDataFrame([*rows, (None, "the dog and the cat", None)], "doc_id long, text string, lang string")
    found = language.with_language(docs).select("lang", "_language", language.held_out().alias("out")).collect()
    assert {(r.lang, r._language.lang, r.out) for r in found} == {("de", "de", False), ("en", "en", False), (None, "en", False)}
