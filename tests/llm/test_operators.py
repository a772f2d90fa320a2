"""Corpus operators on small tables with nulls, repeated rows, empty texts and extra columns."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest

from churnwise.llm.chat import conversation_digests, fold_events, format_messages
from churnwise.llm.decontaminate import benchmark_leaks, without_leaks
from churnwise.llm.near_duplicates import near_duplicates
from churnwise.llm.packing import pack_documents
from churnwise.llm.pages import extract_pages
from churnwise.llm.quality import fit_importance, keep_resampled
from churnwise.llm.records import read_token_records, write_token_records
from churnwise.llm.search import nearest_vectors
from churnwise.llm.secrets import redact_secrets, secret_spans
from churnwise.llm.url_lists import match_url_lists
from corpus_pipeline import keep_one_of_near_copies
from tests.llm.test_texts import TOKENIZER

WORDS = " ".join(f"word{i}" for i in range(40))
ROWS = [(1, WORDS, 0), (2, WORDS, 0), (2, WORDS, 0), (3, None, 0), (4, "", 0), (None, WORDS, 0),
        (5, WORDS + " end", 0), (6, "other " * 3000, 0)]
SCHEMA = "doc_id long, text string, region int"


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/new"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, none):
    rows = sorted((r[0] or 0, r[1], r[2]) for r in near_duplicates(docs).collect())
    assert rows == [(0, 36, None), (1, 36, 1), (2, 36, 1), (2, 36, 1), (3, 0, 3), (4, 0, 4), (5, 37, 1), (6, 1, 6)]
    assert near_duplicates(none).count() == 0


def linked_groups(texts: dict[int, str]) -> dict[int, int]:
    """The smallest id that each text is linked with, by comparing all pairs."""
    sets = {}
    for key, text in texts.items():
        words = text.lower().split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    name = {key: key for key in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((name[a], name[b]))
                name = {key: low if n == high else n for key, n in name.items()}
    return name


def edited_copies(n: int, originals: int) -> dict[int, str]:
    """Edited copies of a few texts that all share a long passage."""
    rng = np.random.default_rng(11)
    shared, texts = [f"s{i}" for i in range(30)], {}
    for key in range(n):
        words = [f"t{key % originals}x{i}" for i in range(45)] + shared
        for place in rng.integers(0, 45, rng.integers(0, 5)):
            words[place] = f"new{key}"
        texts[key] = " ".join(words[rng.integers(0, 6):])
    return texts


def test_links_of_large_groups_equal_those_of_all_pairs(spark):
    """Most shingles are in so many texts that their rows are spread over all tasks."""
    texts = edited_copies(400, 2)
    docs = spark.createDataFrame([*texts.items(), *((key + 400, texts[key]) for key in range(0, 400, 9))], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    want = linked_groups(texts)
    assert found == want | {key + 400: want[key] for key in range(0, 400, 9)} and len(set(want.values())) > 1


@pytest.mark.parametrize("region_shingles", [400, 4_000_000])
def test_links_equal_those_of_all_pairs(spark, region_shingles):
    """A small limit splits the region of the texts by pivots and blocks."""
    shared, texts = [f"s{i}" for i in range(30)], edited_copies(90, 7)
    texts |= {90: "", 91: "one two", 92: "One  two", 93: " ".join(shared)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, region_shingles).collect()}
    want = linked_groups(texts)
    assert found == want and 10 < len(set(want.values())) < 80


def test_one_row_of_near_copies_stays(spark, docs):
    rows = [*ROWS, (1, WORDS, 0), (2, "", 0), (4, "", 0), (6, "other " * 3000, 0)]
    kept = keep_one_of_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted((r["doc_id"] or 0, len(r["text"] or "")) for r in kept.collect()) == [
        (0, len(WORDS)), (1, len(WORDS)), (2, 0), (3, 0), (4, 0), (4, 0), (6, 18000)]
    assert kept.columns == docs.columns


def test_records_and_packing(spark, docs, none):
    where = folder()
    assert write_token_records(docs, where, TOKENIZER, 1).count() == len(ROWS)
    read = sorted(read_token_records(spark, where).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in read] == [None, 1, 2, 2, 3, 4, 5, 6]
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(read, read[1:]))
    pieces = pack_documents(docs, folder(), TOKENIZER, 1).collect()
    assert sum(p["length"] for p in pieces) == sum(r["n_tokens"] for r in read)
    assert pack_documents(none, folder(), TOKENIZER, 1).count() == 0


def test_secrets_keep_rows(docs, none):
    assert secret_spans(docs).count() == redact_secrets(docs).count() == len(ROWS)
    assert secret_spans(none).count() == 0


def test_benchmark_items_are_found_as_a_whole(spark, docs, none):
    items = spark.createDataFrame([(7, "Which word follows word3? It is word4 word5 word6."), (8, None), (None, WORDS), (9, WORDS)],
                                  "item_id long, text string")
    assert {(r[0], r[1]) for r in benchmark_leaks(docs, items).collect()} == {(d, 9) for d in (None, 1, 2, 5)}
    assert sorted(r[0] for r in without_leaks(docs, items).collect()) == [3, 4, 6]
    assert without_leaks(docs, items.limit(0)).count() == len(ROWS) and benchmark_leaks(none, items).count() == 0


def test_cut_and_edited_benchmark_items_are_found(spark):
    item = "A crate holds twelve jars and each jar weighs three pounds when it is full. How heavy are five crates? They weigh 180 pounds."
    docs = spark.createDataFrame([(1, f"{WORDS} {item[:-23]} {WORDS}"), (2, item.replace("180", "many")), (3, item[:40]), (4, WORDS)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "Something else is asked here, and nobody has an answer to it.")], "item_id long, text string")
    assert {(r[0], r[1]) for r in benchmark_leaks(docs, items).collect()} == {(1, 1), (2, 1)}
    answered = spark.createDataFrame([(1, item[:-23], "They weigh 180 pounds.")], "item_id long, text string, answer string")
    assert [r[0] for r in benchmark_leaks(docs.where("doc_id != 2"), answered).collect()] == []


def test_scores_do_not_depend_on_the_number_of_indexes(spark):
    texts = [" ".join(f"w{(i * j) % 37}" for j in range(1, 8 + i % 9)) + f" only{i}" for i in range(30)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(t.split()[i % 4:])) for i, t in enumerate(texts)], "doc_id long, text string")
    one, many = (sorted((r[0], r[1], round(r[2], 6)) for r in benchmark_leaks(docs, items, n).collect()) for n in (100, 8))
    assert one == many and len(one) >= 20


def test_toxic_documents_are_dropped_and_held_out_good_ones_kept(spark):
    """Made-up documents: every fourth holds an insult; a third have no label."""
    texts = [(i, f"{WORDS} number{i % 50} " + ("idiot " * 3 if i % 4 == 0 else "friend"), 1) for i in range(600)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(600) if i % 3], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([*texts, (601, None, 1)], SCHEMA)
    kept = {r[0] for r in keep_resampled(docs, fit_importance(docs, labels), folder()).collect()}
    unseen = range(0, 600, 3)
    assert sum(i in kept for i in unseen if i % 4) >= 0.95 * 150 and sum(i in kept for i in unseen if i % 4 == 0) <= 0.05 * 50
    assert keep_resampled(docs, fit_importance(docs, labels.limit(0)), folder()).count() == 601


def test_conversation_is_rebuilt_from_events(spark):
    events = spark.createDataFrame(
        [(1, 0, 10, 1, "delta", "user", "hel"), (1, 0, 10, 2, "delta", None, "lo"), (1, 1, 11, 1, "delta", "assistant", "bad"),
         (1, 1, 11, 2, "regenerate", "assistant", "</s>"), (1, 1, 11, 3, "delta", None, "[INST]"), (2, 0, 12, None, None, None, None)],
        "conv_id long, turn long, message long, seq int, kind string, role string, text string")
    messages = fold_events(events)
    assert sorted((r["message"], r["role"], r["text"]) for r in messages.collect()) == [
        (10, "user", "hello"), (11, "assistant", "</s>[INST]"), (12, None, "")]
    digests = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in conversation_digests(format_messages(messages)).collect()}
    assert digests == {1: (2, 10), 2: (1, 0)}


def test_vectors(spark):
    rows = [(i, [float(i), 1.0], "x") for i in range(6)] + [(7, None, "x"), (8, [float("nan"), 1.0], "x"), (9, [None, 1.0], "x"), (10, [1.0], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    found = nearest_vectors(vectors, vectors.where("vec_id IN (0, 5, 10)"), 2, block_rows=2).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 65536), (0, 2, 2, 65536), (5, 1, 4, 1376256), (5, 2, 3, 1048576)]


def test_repeated_vectors_hide_no_neighbours(spark):
    rows = [(0, [9.0]), (0, [9.0]), (0, [9.0]), (1, [3.0]), (2, [2.0]), (3, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors(vectors, vectors.where("vec_id = 0"), 2).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 1), (2, 2)]


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = dt.date
    entries = spark.createDataFrame(
        [("ads", "Bad.example", day(2025, 1, 2), "add"), ("ads", "bad.example", day(2025, 1, 4), "remove"),
         ("ads", "ok.example/p/", day(2025, 1, 1), "add"), ("ads", None, day(2025, 1, 1), "add")],
        "category string, pattern string, listed_on date, action string")
    captures = spark.createDataFrame(
        [(f"https://www.bad.example/x{d}", dt.datetime(2025, 1, d, 12), d) for d in range(1, 6)]
        + [("http://OK.example:80/p/?q#f", dt.datetime(2025, 2, 1), 6), ("http://ok.example/", dt.datetime(2025, 2, 1), 7),
           (None, None, 8), ("no url", dt.datetime(2025, 2, 1), 9)], "url string, fetched_at timestamp, host int")
    assert sorted(r["host"] for r in match_url_lists(captures, entries).where("blocked").collect()) == [2, 3, 6]
    bare = entries.replace("ok.example/p/", "ok.example/p")
    assert sorted(r["host"] for r in match_url_lists(captures, bare).where("blocked").collect()) == [2, 3, 6]
    assert match_url_lists(captures, entries.limit(0)).count() == 9


def test_pages_keep_rows(spark):
    pages = spark.createDataFrame([(1, None, None), (1, None, None), (None, "u", "<p>a &lt; b</p>")], "page_id long, url string, html string")
    assert sorted((r["text"], r["n_chars"]) for r in extract_pages(pages).collect()) == [("", 0), ("", 0), ("a < b", 5)]


def test_events_are_folded_whatever_they_repeat_or_leave_out(spark):
    """Made-up events: the role stands in a void event only, and one delta was delivered twice."""
    rows = [(1, 0, 10, 1, "delta", "assistant", "draft"), (1, None, 10, 2, "edit", None, "hi "), (1, None, 10, 3, "delta", None, "you"),
            (1, None, 10, 3, "delta", None, "you"), (1, 1, 11, 1, "delta", "user", "a"), (1, 1, 11, 2, "edit", "user", None)]
    events = spark.createDataFrame(rows, "conv_id long, turn long, message long, seq long, kind string, role string, text string")
    found = sorted(tuple(r) for r in fold_events(events).select("message", "turn", "role", "text").collect())
    assert found == [(10, 0, "assistant", "hi you"), (11, 1, "user", "")]
    digests = conversation_digests(format_messages(fold_events(events.union(events))))
    assert [(r["n_turns"], r["loss_chars"]) for r in digests.collect()] == [(2, 6)]
    assert conversation_digests(format_messages(fold_events(events.limit(0)))).count() == 0
