"""Boilerplate in small hosts, and archive headers that hold other headers' words."""

from __future__ import annotations

import random
import tempfile

from gearsight.llm import archive, quality


def test_boilerplate_of_a_small_host_is_removed(spark):
    rng = random.Random(1)
    line = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(12))
    menu = "Home News About us Contact"
    # Made-up pages: ten of one host share a menu; on another host, copies of one page with small edits share nearly all.
    rows = [(i, "\n".join([menu, line(), line(), line()]), "small") for i in range(10)]
    shared = [line() for _ in range(20)]
    rows += [(100 + i, "\n".join(shared + [line()]), "copies") for i in range(30)]
    rows += [(200 + i, "\n".join([line(), line()]), "copies") for i in range(20)]
    kept = {r["doc_id"]: r["text"] for r in quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(kept) == 60
    assert all(menu not in kept[i] and kept[i].count("\n") == 2 for i in range(10))
    assert all(kept[100 + i].count("\n") >= 15 for i in range(30))


def test_header_names_inside_an_address_mean_nothing(spark):
    # A made-up address that tries to pass for a header line.
    pages = [(1, "http://a/ WARC-Refers-To: <urn:page:5>\r\nWARC-Refers-To: <urn:page:6>", "x" * 200), (2, None, "x" * 200), (3, "http://b/", None)]
    made = archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive")
    rows = {r["page_id"]: (r["record_type"], r["refers_to"]) for r in archive.read_archive(spark, made).collect()}
    assert rows == {1: ("response", None), 2: ("revisit", 1), 3: ("response", None)}


def test_a_menu_counts_whatever_its_hash(spark):
    rng = random.Random(2)
    line = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(12))
    # Made-up pages that share a menu. Of 20,000 menus, the one with the smallest hash comes before all other lines.
    menu = min((f"Home News {i}" for i in range(20_000)), key=lambda x: quality._line_name(x.encode())[0])
    rows = [(i, "\n".join([menu, line(), line()]), "host") for i in range(40)]
    judged = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert [r["words_left"] for r in judged] == [24] * 40
    assert all(r["kept"] for r in judged)


def test_lines_that_only_some_near_copies_hold_count(spark):
    # Made-up rows: two copies of one document, of which only the second holds line 5, as do all other documents.
    held = [(1, [1, 3]), (1, [1, 5])] + [(mark, [5, 10 * mark]) for mark in range(2, 9)]
    measured = spark.createDataFrame([("host", *x) for x in held], "host string, copy_mark long, lines array<long>")
    limits = quality.Limits(line_share=0.0, line_spread=2.7)  # more than 7.6 of 8 documents
    assert [tuple(r) for r in quality._common_lines(measured, limits).collect()] == [("host", 5)]
