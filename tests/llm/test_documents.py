"""Operators on documents against brute force, on small rows made up for these tests."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gearsight.llm import quality, repeats, sharding, simhash
from tests.conftest import spark

__all__ = ["spark"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, kept string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    line = lambda n: " ".join(word() for _ in range(n))
    shared = line(14)
    texts = [None, "", "   \n", "one", line(40) + "\n" + shared, shared + "\n" + line(30), "x" * 5000, "漢字 " * 60]
    texts += [line(rng.randint(1, 80)) for _ in range(20)]
    texts += [texts[4], texts[9], (texts[10] or "") + " tail", "A b" * 30 + shared + "a b" * 30]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, copies, and extra columns named like those of results."""
    rows = [(i, t, None, None if i % 5 == 0 else f"h{i % 2}", None, 7, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_equal_a_search_of_all_strings(docs):
    texts = [(t or "").encode() for t in _texts()]
    first: dict[bytes, int] = {}
    for i, data in enumerate(texts):
        for j in range(len(data) - 49):
            first.setdefault(data[j : j + 50], i)
    got = {r["doc_id"]: r for r in repeats.removal_digests(docs).collect()}
    assert len(got) == len(texts)
    for i, data in enumerate(texts):
        gone = np.zeros(len(data), dtype=bool)
        for j in range(len(data) - 49):
            if first[data[j : j + 50]] < i:
                gone[j : j + 50] = True
        runs = int(np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1))
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(data), int(gone.sum()), runs)


def test_repeats_are_the_same_with_anchors_taken_apart(docs, monkeypatch):
    plain = sorted(repeats.removal_digests(docs).collect())
    monkeypatch.setattr(repeats, "HOT_DOCUMENTS", 1)
    monkeypatch.setattr(repeats, "SEGMENT_SHARE", 500)
    assert sorted(repeats.removal_digests(docs).collect()) == plain


def test_a_common_phrase_is_dealt_to_many_tasks(spark, monkeypatch):
    """The phrase is shorter than a repeated string, so each segment around it is different."""
    monkeypatch.setattr(repeats, "HOT_DOCUMENTS", 100)
    rng = random.Random(8)
    noise = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(60))
    rows = [(i, f"{noise()}all rights are reserved by their several owners.{noise()}") for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    shared = repeats._shared_anchors(texts, 1)
    dealt = repeats._dealt_segments(texts.join(shared, "doc_id"), 16, repeats._hot_anchors(shared))
    sizes = [r[1] for r in dealt.filter("bucket >= 0").groupBy("bucket").agg(F.sum(F.size("parts"))).collect()]
    assert len(sizes) == 16
    assert max(sizes) < 2 * sum(sizes) / len(sizes)


def test_removing_repeats_keeps_the_columns(docs, empty):
    out = repeats.remove_repeats(docs)
    assert out.columns == docs.columns
    assert out.count() == docs.count()
    assert repeats.remove_repeats(empty).count() == 0


def test_near_groups_equal_all_pairs(docs, empty):
    prints = [simhash.fingerprint(t or "") for t in _texts()]
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_groups(docs).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))
    assert simhash.near_groups(empty).count() == 0


def test_thresholds_of_parts_cover_the_distance():
    rng = np.random.default_rng(1)
    bits = rng.random((500, 64)) < np.linspace(0.05, 0.95, 64)
    both = bits.astype(float).T @ bits / len(bits)
    one = np.diag(both)
    agree = both**2 + (one[:, None] - both) ** 2 + (one - both) ** 2 + (1 - one[:, None] - one + both) ** 2
    for distance in (0, 1, 2, 3):
        parts = simhash.plan_parts(agree, 10**6, distance)
        used = [b for group, _ in parts for b in group]
        assert len(used) == len(set(used))
        assert sum(t + 1 for _, t in parts) == distance + 1


def test_repeated_words_include_the_first_window():
    words = [b"w%d" % i for i in range(8)]
    assert quality.repeated_words(words + [b"x"] + words) == 16
    assert quality.repeated_words([b"a"] * 9) == 9
    assert quality.repeated_words(words) == 0


def test_boilerplate_of_a_host_depletes_documents(spark):
    notice = " ".join(f"notice{i}" for i in range(30))
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(40))
    rows = [(i, f"{notice}\n{own(i) if i % 2 else i}", "en", "h", 1, 1, "") for i in range(60)]
    rows += [(100 + i, own(7), "en", "h", 1, 1, "") for i in range(50)] + [(200, notice, "en", None, 1, 1, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r["doc_id"] for r in quality.keep_good_documents(docs).collect()}
    # Copies of a good document stay, as does a notice that its own host shows once.
    assert kept == {i for i in range(60) if i % 2} | {100 + i for i in range(50)} | {200}


def test_boilerplate_lines_are_removed_from_texts(spark):
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(40))
    rows = [(i, f"Home |  About\n\n{own(i)}\nhome | about\né{i}", "en", "h", 1, 1, "x") for i in range(30)]
    rows += [(100, f"Home | About\n{own(100)}", "en", "other", 1, 1, "x")]
    kept = quality.keep_good_documents(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    expected = {i: f"\n{own(i)}\né{i}" for i in range(30)} | {100: rows[-1][1]}
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == expected


def test_shards_are_level_and_keep_copies_together(docs, empty):
    rows = sharding.shard_documents(docs, 4).collect()
    texts = [(t or "").encode() for t in _texts()]
    places, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 1, zlib.crc32(texts[r["doc_id"]]))
        places[r["shard"]].append(r["slot"])
        homes[texts[r["doc_id"]]].add(r["shard"])
    assert all(sorted(x) == list(range(len(x))) for x in places.values())
    assert all(len(x) == 1 for x in homes.values())
    assert sharding.shard_documents(empty, 4).count() == 0


def test_best_fit_takes_the_tightest_room():
    rng = random.Random(2)
    sizes = sorted((rng.randint(1, 90) for _ in range(900)), reverse=True)
    rooms: list[int] = []
    for size, shard in zip(sizes, sharding.best_fit(sizes, 100)):
        fitting = [r for r in rooms if r >= size]
        if shard == len(rooms):
            assert not fitting
            rooms.append(100)
        else:
            assert rooms[shard] == min(fitting)
        rooms[shard] -= size
    assert docs_fit(rooms)


def docs_fit(rooms: list[int]) -> bool:
    return min(rooms) >= 0


def test_null_ids_do_not_crash(spark):
    rows = [(None, "a b c " * 20, None, None, None, 1, ""), (None, "a b c " * 20, None, None, None, 1, ""), (3, "a b c " * 20, None, None, None, 1, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert repeats.remove_repeats(docs).filter(F.length("text") > 0).count() == 1
    assert simhash.keep_one_of_each(docs).count() == 3
    assert sharding.shard_documents(docs, 2).count() == 3
    assert quality.judge_documents(docs).count() >= 3
