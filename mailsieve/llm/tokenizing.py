"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from tokenizers import Tokenizer

from mailsieve.llm.arrays import chunk_by_bytes, concat_ranges
from mailsieve.operators.lookup import find_row_indices

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 96 * 2**20
_BYTES_PER_CHUNK = 8 * 2**20
_TEXTS_PER_CALL = 256
# A Latin-script word with trailing punctuation. Case and punctuation variants need no separate cache entries.
_PLAIN_WORD_PATTERN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[!-&(-/:;?]*)$"
_PROBE_TEXT = " Two  WORDS,\tthen\r\n\nÉté!! it's\x0b12.5\x0c(or so). ' s "


def narrowest_id_type(tokenizer_path: str) -> np.dtype:
    """Return the smallest unsigned dtype that can hold every token id of the tokenizer."""
    return np.min_scalar_type(
        max(Tokenizer.from_file(tokenizer_path).get_vocab().values())
    ).newbyteorder("<")


def widen_ids(token_ids: Column | str, id_type: np.dtype) -> Column:
    """Upcast packed token ids from ``id_type`` to ``ID_TYPE``. The column must not contain nulls."""

    @arrow_udf("binary")
    def widen(pieces: pa.Array) -> pa.Array:
        packed_ids = pieces.to_numpy(zero_copy_only=False)
        return pa.array(
            (
                np.frombuffer(ids, id_type).astype(ID_TYPE).tobytes()
                for ids in packed_ids
            ),
            pa.binary(),
        )

    return widen(token_ids)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    id_type: np.dtype = ID_TYPE,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split sequences longer than ``max_length`` into pieces of that length.

    Returns ``id_col``, ``piece`` (zero-based), ``start``, ``length`` and ``token_ids``, which holds the ids packed as
    ``id_type`` (32-bit little-endian by default). A null or empty text yields the single piece ``[end_id]``. Each row
    is encoded independently, even if its id is null or duplicated; other columns are dropped. Executors do not need a
    copy of the tokenizer file.
    """
    # Python workers reuse broadcast values across tasks, so the encoder's word cache is reused as well.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    end_bytes = np.array([end_id], ID_TYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = worker_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"], _BYTES_PER_CHUNK):
                encoded = pc.binary_join_element_wise(
                    state["encoder"].encode(batch["text"][chunk]), end_bytes, b""
                )
                yield _split_into_pieces(
                    batch["id"][chunk], encoded, max_length, id_type
                )

    texts = docs.select(
        col(id_col).alias("id"), coalesce(text_col, lit("")).alias("text")
    )
    key_type = texts.schema["id"].dataType.simpleString()
    pieces = texts.mapInArrow(
        tokenize_batches,
        f"id {key_type}, piece int, start long, length long, token_ids binary",
    )
    return pieces.withColumnRenamed("id", id_col)


class Encoder:
    """Executor-side encoder that converts texts to packed token ids.

    A tokenizer that ignores whitespace and case gives a word the same ids regardless of context. For such tokenizers,
    each distinct word is encoded once and cached, up to a fixed cache size in bytes.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())
        probe = pa.array([_PROBE_TEXT])
        self.works_by_word = self._encode_by_word(probe) == self._encode_whole(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Texts must not be null."""
        return (
            self._encode_by_word(texts.cast(pa.string()))
            if self.works_by_word
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        packed = []
        for offset in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts.slice(offset, _TEXTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            packed += [
                np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings
            ]
        return pa.array(packed, pa.binary())

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        stems, suffixes = pc.extract_regex(
            words.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        stems = pc.coalesce(pc.utf8_lower(stems), words.dictionary)
        part_ids = self._recall(pa.concat_arrays([stems, suffixes.fill_null("")]))
        word_ids = pc.binary_join_element_wise(
            part_ids[: len(stems)], part_ids[len(stems) :], b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, word_ids.take(words.indices)),
            b"",
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        cache_rows = find_row_indices(words, self._words)
        misses = pc.if_else(cache_rows < 0, words, None).dictionary_encode()
        new_ids = self._encode_whole(misses.dictionary)
        ids = pc.coalesce(
            self._word_ids.take(pa.array(cache_rows, mask=cache_rows < 0)),
            new_ids.take(misses.indices),
        )
        if (
            sum(
                array.nbytes
                for array in (self._words, self._word_ids, misses.dictionary, new_ids)
            )
            <= _MAX_CACHE_BYTES
        ):
            self._words = pa.concat_arrays([self._words, misses.dictionary])
            self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return ids


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, max_length: int, id_type: np.dtype
) -> pa.RecordBatch:
    n_tokens = pc.binary_length(encoded).to_numpy().astype(np.int64) // ID_TYPE.itemsize
    n_pieces = -(-n_tokens // max_length)
    doc_idx = np.arange(len(doc_ids)).repeat(n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(n_tokens[doc_idx] - piece_idx * max_length, max_length)
    offsets = (np.append(0, lengths.cumsum()) * id_type.itemsize).astype(np.int32)
    packed = pa.array(
        np.frombuffer(encoded.buffers()[2], ID_TYPE, n_tokens.sum())
    ).cast(pa.from_numpy_dtype(id_type))
    token_ids = pa.Array.from_buffers(
        pa.binary(), len(piece_idx), [None, pa.py_buffer(offsets), packed.buffers()[1]]
    )
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        piece_idx * max_length,
        lengths,
        token_ids,
    ]
    return pa.record_batch(columns, ["id", "piece", "start", "length", "token_ids"])
