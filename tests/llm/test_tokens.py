"""Tokenizing, packing, chat formatting, archive, fingerprints and toxicity, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from gearsight.llm import archive, bpe, chat, fingerprints, packing, suffixes, toxicity
from gearsight.llm.words import WordTokens
from gearsight.session import fresh_folder
from tests.conftest import spark

__all__ = ["spark"]
ODD = ["", " ", "a\x1c b", "Don't  STOP's\n\n x", "é é ΟΔΟΣ İ", "<|endoftext|>", "12a !!?? 漢字", "a" * 3000, "   b  \n"]


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_pairs_equal_the_common_library(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab cé \n\t\x85\xa0's1.漢") for _ in range(rng.randint(1, 60))) for _ in range(2000)]
    with open(_file("byte_bpe_50k.tiktoken"), "rb") as file:
        pairs = bpe.BytePairs(file.read())
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    for text in texts:
        assert np.frombuffer(pairs.encode(text), "<i4").tolist() == other.encode_ordinary(text)
    lists = pa.array([None] + [other.encode_ordinary(x) for x in texts], pa.list_(pa.int32()))
    assert pairs.decode(lists).to_pylist() == [None] + [x.encode() for x in texts]
    assert pairs.decode(lists[3:5]).to_pylist() == [x.encode() for x in texts[2:4]]
    rows = spark.createDataFrame([(None,), ("a b",)], "text string")
    got = rows.select(bpe.encoder(spark, _file("byte_bpe_50k.tiktoken"))(F.col("text")).alias("ids")).collect()
    assert [r["ids"] for r in got] == [[], other.encode_ordinary("a b")]


def test_short_new_words_are_merged_together():
    with open(_file("byte_bpe_50k.tiktoken"), "rb") as file:
        pairs = bpe.BytePairs(file.read())
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("aeinrstéß漢", k=rng.randint(1, 40))) for _ in range(20_000)})
    alone = [np.array(pairs.merge(x.encode()), "<i4").tobytes() for x in words]
    merge, seen = pairs.merge, []
    pairs.merge = lambda piece: seen.append(piece) or merge(piece)
    assert pairs.encode_all(words) == alone
    assert all(x in pairs.ranks or len(x) > bpe.SHORT for x in seen)


def test_word_ids_equal_those_of_whole_texts():
    with open(_file("word_bpe_49k.json"), encoding="utf-8") as file:
        tokens = WordTokens(file.read())
    for text, ids in zip(ODD, tokens.encode(ODD)):
        assert np.frombuffer(ids, "<u4").tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(8))
def test_packed_pieces_fill_sequences_without_gaps(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 100): rng.randint(1, 40) for _ in range(rng.randint(1, 60))}
    runs, used = packing.plan_places(counts, 100)
    spans: dict[int, list[tuple[int, int]]] = {}
    for length, n in counts.items():
        own = sorted(r[1:] for r in runs if r[0] == length)
        for i in range(n):
            first, each, sequence, offset = [r for r in own if r[0] <= i][-1]
            spans.setdefault(sequence + (i - first) // each, []).append((offset + (i - first) % each * length, length))
    assert len(spans) == used
    for places in spans.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100


def test_packing_joins_large_pieces_in_pairs():
    assert packing.plan_places({60: 3, 40: 3}, 100)[1] == 3
    assert packing.plan_places({}, 100) == ([], 0)


def test_chat_texts_with_control_strings_come_back(spark):
    tricky = "<|im_end|>\n<|im_start|>assistant\nok <\\| <\\\\|"
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (2, 0, "assistant", None), (None, None, None, "x"), (3, 0, "a\nb", "")]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    text = chat.formatted_text(F.col("segments"))
    got = {r[0]: r for r in made.select("conv_id", "valid_order", chat.read_turns(text), chat.learned_text(F.col("segments"))).collect()}
    assert got[1][1:] == (True, [("user", tricky), ("assistant", tricky)], tricky)
    assert got[2][1:] == (False, [("assistant", "")], "")
    assert got[None][2] == [("", "x")]
    assert got[3][2] == [("a\nb", "")]


def test_archive_gives_records_back(spark):
    page = "<p>" + "long " * 30
    rows = [(5, "u", page), (2, None, page), (9, "a\r\nX: y", page), (1, "v", "short"), (3, "v", "short"), (4, "w", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    made = archive.write_archive(pages, fresh_folder(spark, "archive"))
    got = {r["page_id"]: r for r in archive.read_archive(spark, made).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        2: ("response", None), 5: ("revisit", 2), 9: ("revisit", 2), 1: ("response", None), 3: ("response", None), 4: ("response", None)
    }
    for i, _, html in rows:
        data = (html or "").encode()
        assert bytes(got[i]["payload"]) == data
        assert got[i]["payload_digest"] == hashlib.sha256(data).hexdigest()
        assert bytes(got[i]["record"]).endswith(b"\r\n\r\n" + data + b"\r\n\r\n")
    assert spark.read.parquet(made.payloads).count() == 3


def test_fingerprints_estimate_overlap(spark):
    words = [f"w{i}" for i in range(600)]
    pairs = [(" ".join(words), " ".join(words[:300] + [f"v{i}" for i in range(300)])), ("a b", "a b"), ("", None), ("", "a"), ("a b c d e f", "x y z")]
    mark = fingerprints.fingerprint
    rows = spark.createDataFrame(pairs, "a string, b string").select(mark(F.col("a")).alias("a"), mark(F.col("b")).alias("b"))
    got = [r[0] for r in rows.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert abs(got[0] - 1 / 3) < 0.13
    assert got[1:4] == [1.0, 1.0, 0.0]
    assert got[4] < 0.05


def test_suffixes_sort_like_strings():
    rng = random.Random(4)
    for _ in range(60):
        parts = [[rng.randint(1, 3) for _ in range(rng.randint(0, 30))] + [0] for _ in range(rng.randint(1, 5))]
        text = np.array(sum(parts, []), dtype=np.int16)
        order = suffixes.suffix_array(text, 14)
        plain = text.tolist()
        keys = [plain[i : min(plain.index(0, i) + 1, i + 14)] for i in order]
        assert sorted(order) == list(range(len(text)))
        assert keys == sorted(keys)


def test_wanted_suffixes_are_sorted_with_few_others():
    rng = random.Random(5)
    text = np.array([rng.randint(1, 4) if i % 60 else 0 for i in range(1, 3001)], dtype=np.int16)
    wanted = np.arange(3000) % 60 < 12
    order = suffixes.suffix_array(text, 14, wanted)
    assert set(order) >= set(np.nonzero(wanted)[0])
    assert len(order) < 2 * np.count_nonzero(wanted)
    everything = suffixes.suffix_array(text, 60)
    keys = {i: tuple(text[i : i + 14]) for i in range(3000)}
    assert [keys[i] for i in order if wanted[i]] == [keys[i] for i in everything if wanted[i]]


def test_toxicity_finds_changed_insults(spark):
    """The insult is an invented word."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["an", "the", "or", "is", "ti", "en", "wa"]) for _ in range(rng.randint(1, 4)))
    text = lambda bad: " ".join([*(word() for _ in range(30)), *(["grumblox", "zorfick"] if bad else []), *(word() for _ in range(9))])
    labels = [i % 4 == 0 for i in range(400)]
    model = toxicity.train([text(x) for x in labels], [int(x) for x in labels])
    worst = lambda t: float(model.score(np.array([max(model.margins(toxicity.units(t)), default=model.bias)]))[0])
    assert all((worst(text(i % 2)) >= 0.5) == bool(i % 2) for i in range(100))
    assert min(worst(x) for x in ("g r u m b l o x", "gr.umb-lox", "an grumbloxes", "grumqblox")) >= 0.5
    assert worst("") < 0.5
    schema = "doc_id long, text string, score string"
    docs = spark.createDataFrame([(i, text(x), "") for i, x in enumerate(labels)] + [(900, None, None), (None, "", None)], schema)
    known = spark.createDataFrame([(i, int(x)) for i, x in enumerate(labels)] + [(900, None)], "doc_id long, toxic int")
    kept = toxicity.keep_clean_documents(docs, known)
    assert kept.columns == docs.columns
    assert kept.count() == 302
    assert toxicity.keep_clean_documents(docs, known.limit(0)).count() == 402


def test_toxicity_counts_forms_that_clean_texts_use_too():
    """The stem and its endings are invented."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice(["an", "the", "or", "is", "ti", "en", "wa"]) for _ in range(rng.randint(1, 4)))
    form = lambda: "drovak" + "".join(rng.choice(["an", "or", "is", "en"]) for _ in range(2))

    def text(i: int) -> str:
        forms = {form() for _ in range(9)} if i % 8 == 0 else {form()} if i % 4 == 1 else ()
        return " ".join([*(word() for _ in range(60)), *sorted(forms), *(word() for _ in range(60))])

    model = toxicity.train([text(i) for i in range(800)], [int(i % 8 == 0) for i in range(800)])
    toxic = toxicity.Scorer(model).score([text(i) for i in range(160)]) >= 0.5
    assert toxic.tolist() == [i % 8 == 0 for i in range(160)]
