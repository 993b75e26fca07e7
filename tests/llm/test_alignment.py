"""Aligned tokens against a token-by-token walk through every document."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
import tokenizers

from gearsight.llm import alignment


def walked(rows: list[tuple], folder: str) -> list[tuple]:
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    of_first = lambda i: bytes(byte[c] for c in first.id_to_token(i))
    of_second = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    counts, found = Counter(), []
    for doc, text in rows:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        bytes_a, bytes_b = [of_first(i) for i in a], [of_second(i) for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
            found.append((doc, 0, 0, [], []))
            continue
        groups, links, i, j = [], [], 0, 0
        while i < len(a):
            start, reach = (i, j), [len(bytes_a[i]), len(bytes_b[j])]
            i, j = i + 1, j + 1
            while reach[0] != reach[1]:
                if reach[0] < reach[1]:
                    reach[0] += len(bytes_a[i])
                    i += 1
                else:
                    reach[1] += len(bytes_b[j])
                    j += 1
            some_a, some_b = a[start[0] : i], b[start[1] : j]
            groups.append(",".join(map(str, some_a)) + "|" + ",".join(map(str, some_b)))
            links += [(x, y) for x in some_a for y in some_b]
        counts.update(set(links))
        found.append((doc, len(a), len(b), groups, links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [
        (doc, n_a, n_b, len(g), len(l), sum(counts[x] == best[x[0]] for x in l), sum(counts[x] for x in l), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for doc, n_a, n_b, g, l in found
    ]


def test_measures_equal_a_walk_through_each_document(spark, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK", 200)
    monkeypatch.setattr(alignment, "_LISTED", 7)
    folder = os.environ["TOKENIZER_DIR"]
    # Made-up texts: scripts, control strings, white space, a character that stands for a space in one vocabulary.
    texts = ["The cat sat on the mat.", "  two  spaces\n\n", None, "", "<|endoftext|> </s>", "naïve café 一二三 \U0001f600\U0001f600", "a▁b", "x" * 500, "\x00\x01", "привет мир"]
    rows = [(i, t) for i, t in enumerate(texts * 3 + [f"The cat number {i} sat" for i in range(40)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS digest", "2 AS chunk").repartition(3)
    found = alignment.align_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    assert sorted(map(tuple, found.collect())) == walked(rows, folder)
    assert alignment.align_documents(docs.limit(0), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").count() == 0
