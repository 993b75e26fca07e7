"""Token ids of whole texts from a word-level tokenizer file, word by word.

A tokenizer that splits texts at white space and drops it gives each word the
same ids wherever it stands. The ids of words are therefore remembered, and
only new words reach the tokenizer.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearsight.llm.common import kept_by_worker, map_batches, portions

#: Words remembered by a Python worker before it starts afresh.
REMEMBERED = 200_000

#: Control characters that str.split() takes for white space and tokenizers don't.
_ODD = re.compile("[\x1c-\x1f]")


class WordTokens:
    """Ids of texts as little-endian 32-bit numbers, equal to what the tokenizer returns for the whole text."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.known: dict[str, bytes] = {}
        # The characters that stand for bytes in the vocabulary: printable ones for themselves, the rest from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.spelling = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(plain)))}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        for some in portions(texts):
            split = [None if _ODD.search(x) or "<|" in x else x.split() for x in some]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self._learn(list(set().union(*(x for x in split if x)) - self.known.keys()))
            get = self.known.__getitem__
            for text, words in zip(some, split):
                yield self._whole(text) if words is None else b"".join(map(get, words))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember new words. Letters followed by punctuation are two tokens' worth, each looked up alone."""
        rest = []
        for word in words:
            stem = word.rstrip(".,;:!?|")
            if stem.isalpha() and "\u03a3" not in stem:
                lower = unicodedata.normalize("NFC", stem).lower()
                if lower.isalpha():
                    ids = self._stem(lower)
                    self.known[word] = ids + self._mark(word[len(stem) :]) if len(stem) < len(word) else ids
                    continue
            rest.append(word)
        for at in range(0, len(rest), 2000):
            some = rest[at : at + 2000]
            for word, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[word] = np.array(found.ids, dtype="<u4").tobytes()

    def _stem(self, letters: str) -> bytes:
        """Ids of a normalised word of letters, straight from the merge model."""
        if (ids := self.known.get(letters)) is None:
            spelled = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.spelling)
            ids = self.known[letters] = b"".join([x.id.to_bytes(4, "little") for x in self.tokenizer.model.tokenize(spelled)])
        return ids

    def _mark(self, punctuation: str) -> bytes:
        if (ids := self.known.get(punctuation)) is None:
            ids = self.known[punctuation] = self._whole(punctuation)
        return ids


#: Follows the ids of each document.
END_OF_DOCUMENT = 1


def token_pieces(docs: DataFrame, tokenizer, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and its end mark, cut at every ``capacity`` ids.

    ``tokenizer`` is a broadcast of the tokenizer file's content. A null text
    is an empty one, and an empty one has the end mark alone.
    """
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        tokens = kept_by_worker("word tokens", lambda: WordTokens(tokenizer.value))
        ids = tokens.encode([x or "" for x in batch.column(1).to_pylist()])
        rows = []
        for doc, data in zip(batch.column(0).to_pylist(), ids):
            data += end
            for start in range(0, len(data), 4 * capacity):
                part = data[start : start + 4 * capacity]
                rows.append((doc, start // (4 * capacity), start // 4, len(part) // 4, zlib.crc32(part)))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        return [pa.array(c, type=k) for c, k in zip(columns, kinds)]

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(columns, "doc_id long, piece int, start long, length long, ids_crc32 long", make, keeps="word tokens")
