"""Token ids of whole texts from a public tokenizer file, as little-endian unsigned 32-bit integers.

White-space separated words are encoded one by one and remembered, because a
corpus repeats most of its words. That gives the ids of the whole text for
tokenizers that never join characters across white space and drop it, such
as BPE with word ends; :func:`encoder` checks this on the tokenizer's own
settings and otherwise encodes whole texts.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from folio.llm.workers import releasing

# Words remembered by one Python worker, and the longest word kept: long words rarely come again.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 600_000, 24

# The first character after the Latin letters.
LATIN_END = 0x250

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship(spark: SparkSession, path: str) -> str:
    """Send the tokenizer file to every executor, also to those that join later; the name tasks find it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _splits_at_space(settings: dict) -> bool:
    """Whether white space only separates: the split drops it and no normalizer looks across it."""
    steps = settings.get("normalizer") or {}
    steps = steps.get("normalizers", [steps])
    first = settings.get("pre_tokenizer") or {}
    first = first.get("pretokenizers", [first])[0]
    pattern = (first.get("pattern") or {}).get("Regex", "")
    return (
        {step.get("type") for step in steps} <= {"NFC", "Replace", "Lowercase"}
        and first.get("type") == "Split"
        and first.get("behavior") == "Removed"
        and first.get("invert") is True
        and " " not in pattern
        and "\\s+" not in pattern.replace("[^\\s", "")
    )


class WordIds(dict):
    """Ids of words as bytes, encoded when first asked for."""

    def __init__(self, tokenizer, encode: Callable[[str], bytes]):
        super().__init__({"": b""})
        self.encode = encode
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split, self.model = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        # How the model gets each letter of Latin scripts, in which a word of letters stays one piece.
        alone = {c: self.split(self.normalize(chr(c))) for c in range(LATIN_END) if chr(c).isalpha()}
        self.letters = {c: pieces[0][0] for c, pieces in alone.items() if len(pieces) == 1}
        self.plain = re.compile("[%s]+" % "".join(map(chr, self.letters))).fullmatch if self.letters else lambda word: None

    def ids(self, word: str) -> bytes:
        """The tokenizer's own steps, called one by one: that skips the offsets that a full encoding keeps."""
        if self.plain(word):
            return array("I", [token.id for token in self.model(word.translate(self.letters))]).tobytes()
        stem = word.rstrip(string.punctuation)
        # The last letter must stay one, or what becomes of it joins the punctuation.
        if stem and stem != word and ord(stem[-1]) in self.letters:
            return self[stem] + self[word[len(stem) :]]
        return self.encode(word)

    def __missing__(self, word: str) -> bytes:
        ids = self.ids(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
                self[""] = b""
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids, without special tokens added."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def whole(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    with open(path, encoding="utf-8") as file:
        if not _splits_at_space(json.load(file)):
            return whole
    words = WordIds(tokenizer, whole)
    # Special tokens are found in the text as it is, before it is split.
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def by_word(text: str) -> bytes:
        if any(token in text for token in special):
            return whole(text)
        return b"".join(map(words.__getitem__, text.replace("\n", " ").split(" ")))

    return by_word


def id_encoder(spark: SparkSession, path: str, end_id: int) -> Callable[[], Callable[[str | None], bytes]]:
    """What tasks call for their own function from a text to its ids and ``end_id``; null counts as empty."""
    name = ship(spark, path)
    end = np.array([end_id], "<u4").tobytes()

    def start() -> Callable[[str | None], bytes]:
        ids = encoder(SparkFiles.get(name))
        return lambda text: ids(text) + end if text else end

    return start


def with_token_ids(
    docs: DataFrame, path: str, end_id: int, text: str = "text", output: str = "ids"
) -> DataFrame:
    """Replace ``text`` by binary column ``output``: the text's token ids, then ``end_id``.

    Null text counts as empty, so its ids are the end id alone. All other
    columns stay; a column already named ``output`` is replaced.
    """
    start = id_encoder(docs.sparkSession, path, end_id)
    kept = [f for f in docs.schema.fields if f.name not in (text, output)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"`{output}` binary"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = start()
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                out = pa.array([ids(t.as_py()) for t in batch.column(text)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name) for f in kept), out], [*(f.name for f in kept), output]
                )

    return docs.mapInArrow(releasing(encode), schema)
