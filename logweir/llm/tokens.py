"""Encode text using a tokenizer file from the `tokenizers` library."""

import os
import re
import string
import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweir.llm.frames import WHITESPACE, text_or_empty
from logweir.llm.texts import iter_blocks

ID_TYPE = np.dtype("<u4")
BLOCK_BYTES = 2**22
_MAX_CACHE_ENTRIES = 2**19

_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(string.punctuation)}]*)")
# Probe inputs used to detect whether a tokenizer encodes the parts of a text independently.
_PROBE_WORDS = ("It's", "a", "probe,", "42", "\u0301é", "ΟΔΟΣ", "日本語", "...", "end")
_PLAIN_PROBES = (
    _LETTERS,
    "McÉtagère",
    "the" + string.punctuation,
    *(f"Word{mark}" for mark in string.punctuation),
)


class _BoundedCache(dict):
    """Memoize a function for the first `_MAX_CACHE_ENTRIES` short strings, which should include the common ones."""

    def __init__(self, func: Callable[[str], bytes]):
        self._function = func

    def __missing__(self, key: str) -> bytes:
        value = self._function(key)
        if len(self) < _MAX_CACHE_ENTRIES and len(key) < 64:
            self[key] = value
        return value


class Encoder:
    """Encode texts as token IDs without special tokens, appending `end_id` to each text.

    Normalisation and pre-tokenization dominate tokenizer runtime, so two fast paths are enabled when probes
    show they give the same output. If the tokenizer discards whitespace, each distinct word is encoded once and
    the IDs are concatenated. If it also normalises Latin letters independently and splits off punctuation, such
    words are passed directly to its model. Otherwise, each text is encoded in full.
    """

    def __init__(self, definition: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = _pack_ids([end_id])
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())

        model = self._tokenizer.model
        self._stems = _BoundedCache(
            lambda stem: _pack_ids([token.id for token in model.tokenize(stem)])
        )
        self._endings = _BoundedCache(self._whole)
        self._spelling = str.maketrans(
            {letter: self._spelled(letter) for letter in _LETTERS}
        )
        supports_plain_words = all(
            self._plain_word(word) == self._whole(word) for word in _PLAIN_PROBES
        )
        self._words = _BoundedCache(
            self._plain_word if supports_plain_words else self._whole
        )
        probe_encodings = {
            self._whole(sep + sep.join(_PROBE_WORDS) + sep)
            for sep in (*WHITESPACE, WHITESPACE)
        }
        self._drops_whitespace = probe_encodings == {
            b"".join(map(self._whole, _PROBE_WORDS))
        }

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return one binary value per text, holding its token IDs as little-endian unsigned 32-bit integers."""
        if self._drops_whitespace:
            word_lists = pc.ascii_split_whitespace(texts)
            words = word_lists.values.dictionary_encode()
            word_ids = _map_to_binary(self._words.__getitem__, words.dictionary).take(
                words.indices
            )
            ids = pc.binary_join(
                pa.ListArray.from_arrays(word_lists.offsets, word_ids), b""
            )
        else:
            ids = _map_to_binary(self._whole, texts)
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _whole(self, text: str) -> bytes:
        return _pack_ids(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def _plain_word(self, word: str) -> bytes:
        if match := _PLAIN_WORD.fullmatch(word):
            return (
                self._stems[match[1].translate(self._spelling)]
                + self._endings[match[2]]
            )
        return self._whole(word)

    def _spelled(self, letter: str) -> str:
        """Apply the tokenizer's normalisation and pre-tokenization to a single letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _map_to_binary(func: Callable[[str], bytes], texts: pa.Array) -> pa.Array:
    return pa.array(list(map(func, texts.to_numpy(zero_copy_only=False))), pa.binary())


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a getter for a lazily created per-worker `Encoder`, whose word cache is reused across tasks.

    The tokenizer definition is broadcast, so executors do not need access to the file.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"], end_id
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return `doc_id` and `ids` (see `Encoder.encode`) for each row. Null or empty text yields only `end_id`."""
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, BLOCK_BYTES):
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "ids": get_encoder().encode(block["text"])}
            )

    return docs.select(F.col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )
