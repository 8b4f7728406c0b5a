"""Tokenize whole documents using a vocabulary file from the `tokenizers` library."""

import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from habitmap.llm.arrays import (
    runs_to_binary_array,
    split_batches_by_size,
    runs_to_list_array,
    to_utf8_bytes,
)
from habitmap.llm.rows import text_or_empty

# Token ids are stored in a binary column as packed little-endian uint32 values.
ID_TYPE = np.dtype("<u4")
# A worker clears its word cache once the words and their ids exceed this size.
CACHE_BYTES = 2**25

# Keep batches small, because encoding uses many times the input size in memory.
_TEXT_BATCH_BYTES = 2**20
_ENCODE_BATCH_SIZE = 1024
_WORD_CACHE_SCHEMA = pa.schema(
    {"word": pa.string(), "ids": pa.list_(pa.from_numpy_dtype(ID_TYPE))}
)
_PROBE_TEXT = "A PROBE,  with\tfour\nkinds of Space... and so.on, e.g. this. "

# Concatenated token ids for a batch of texts, and each text's start offset plus the final end.
Encoded = tuple[np.ndarray, np.ndarray]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def tokenize(
    docs: DataFrame, vocabulary: str, eos_id: int, by_word: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and full-text token `ids`, adding only a trailing `eos_id`.

    Null text is treated as empty and yields just `eos_id`. The vocabulary file is read on the
    driver and broadcast. `by_word` encodes each distinct word only once, which is several times
    faster. It requires a tokenizer that ignores case and whitespace and splits words at commas and
    periods, and raises ValueError otherwise.
    """
    definition = Path(vocabulary).read_text(encoding="utf-8")
    if by_word and not WordEncoder(definition).agrees_on(_PROBE_TEXT):
        raise ValueError(
            f"{vocabulary} reads case or white space, so it cannot go word by word"
        )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        state = broadcast_state.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = (WordEncoder if by_word else TextEncoder)(
                state["definition"]
            )
        for batch in split_batches_by_size(batches, "text", _TEXT_BATCH_BYTES):
            ids, offsets = state["encoder"].encode(batch["text"])
            ids_with_eos = runs_to_binary_array(
                offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], eos_id)
            )
            yield batch.select(["doc_id"]).append_column("ids", ids_with_eos)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(encode, "doc_id bigint, ids binary")


class TextEncoder:
    """Encodes each text in full, ignoring the tokenizer's truncation and padding settings."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Encoded:
        ids, lengths = [np.empty(0, ID_TYPE)], [0]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), ID_TYPE))
            lengths += map(len, batch_ids)
        return np.concatenate(ids), np.cumsum(lengths)


class WordEncoder:
    """Assembles each text's token ids from a per-word cache, encoding only cache misses."""

    def __init__(self, definition: str):
        self.encoder = TextEncoder(definition)
        added_tokens = self.encoder.tokenizer.get_added_tokens_decoder().values()
        self.special = re.compile(
            b"|".join(re.escape(t.content.encode().lower()) for t in added_tokens)
        )
        self._forget()

    @property
    def words(self) -> pa.ChunkedArray:
        return self.known["word"]

    def encode(self, texts: pa.Array) -> Encoded:
        if self.known.nbytes > CACHE_BYTES:
            self._forget()
        word_lists = _split_words(
            [self._lowered(text) for text in to_utf8_bytes(texts)]
        )
        dict_encoded = pc.dictionary_encode(word_lists.values)
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.take(word_lists.offsets).to_numpy()

    def agrees_on(self, text: str) -> bool:
        """Return whether per-word and full-text encoding produce the same ids for `text`."""
        return np.array_equal(
            *(encoder.encode(pa.array([text]))[0] for encoder in (self, self.encoder))
        )

    def _lowered(self, text: bytes) -> bytes:
        """Lowercase ASCII letters unless the text contains a special token, where case matters."""
        return text if self.special.search(lowered := text.lower()) else lowered

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, appending misses to the cache without copying it."""
        # Build the hash table on the batch's words rather than the larger cache to keep it small.
        positions = pc.index_in(self.words, words)
        hits = positions.drop_null().to_numpy()
        cached_ids = self.known["ids"].filter(positions.is_valid())

        misses = np.delete(np.arange(len(words)), hits)
        ids, offsets = self.encoder.encode(new_words := words.take(misses))
        new_ids = runs_to_list_array(offsets, ids)
        if len(misses):
            new_entries = pa.table([new_words, new_ids], schema=_WORD_CACHE_SCHEMA)
            self.known = pa.concat_tables([self.known, new_entries])
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.append(hits, misses).argsort()
        )

    def _forget(self) -> None:
        self.known = _WORD_CACHE_SCHEMA.empty_table()


def _split_words(texts: list[bytes]) -> pa.ListArray:
    """Split texts into words, detaching commas and periods after a letter to reduce variants."""
    offsets = np.cumsum([0, *map(len, texts)])
    chars = np.frombuffer(b"".join(texts), np.uint8)
    punct_indices = (
        np.flatnonzero((chars[1:] == ord(",")) | (chars[1:] == ord("."))) + 1
    )
    punct_indices = punct_indices[
        (chars[punct_indices - 1] >= ord("a")) & (chars[punct_indices - 1] <= ord("z"))
    ]
    spaced_texts = runs_to_binary_array(
        offsets + punct_indices.searchsorted(offsets),
        np.insert(chars, punct_indices, ord(" ")),
    )
    return pc.ascii_split_whitespace(spaced_texts.view(pa.string()))
