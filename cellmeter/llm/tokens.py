"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellmeter.sources.workspace import ship_library

ID_BYTES = 4
"""Token ids are packed into binary values as little-endian unsigned 32-bit integers."""

_SLICE_BYTES = 16 << 20
_WORDS_PER_CALL = 256
_CACHE_BYTES = 64 << 20
_SEPARATOR = " ~ "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file on the submitting machine, and the end-of-sequence (EOS) id that ends every example.

    Set ``ignores_spaces`` if the tokenizer drops whitespace and no token spans it. Each worker then
    encodes only the words missing from its cache, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    ignores_spaces: bool = False

    def encode(self, spark: SparkSession, *columns: str) -> list[Column]:
        """Return the token ids of each text column without special tokens, treating null as empty."""
        ship_library(spark)
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoder = (
            _WordEncoder(tokenizer)
            if self.ignores_spaces
            else partial(_encode_full_texts, tokenizer)
        )
        broadcast_encoder = spark.sparkContext.broadcast(encoder)

        @F.arrow_udf("binary")
        def token_ids(texts: pa.Array) -> pa.Array:
            slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _SLICE_BYTES
            boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
            return pa.concat_arrays(
                [broadcast_encoder.value(texts[a:b]) for a, b in pairwise(boundaries)]
            )

        return [
            token_ids(F.make_valid_utf8(F.coalesce(name, F.lit(""))))
            for name in columns
        ]

    def end(self) -> Column:
        """Return the EOS token id as a binary literal."""
        return F.lit(self.end_id.to_bytes(ID_BYTES, "little"))


def tokenize_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each ``doc_id, text`` row into ``doc_id, ids, loss_mask``.

    The mask is null, meaning every token contributes to the loss. Null or empty text yields only the
    EOS token. Other columns are ignored.
    """
    (ids,) = vocabulary.encode(docs.sparkSession, "text")
    return docs.select(
        "doc_id",
        F.concat(ids, vocabulary.end()).alias("ids"),
        F.lit(None).cast("binary").alias("loss_mask"),
    )


def tokenize_instructions(examples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each ``doc_id, prompt, response`` row into ``doc_id, ids, loss_mask``, treating null as empty.

    The mask has one byte per token: 0 for the prompt, and 1 for the response and the EOS token.
    """
    prompt, response = vocabulary.encode(examples.sparkSession, "prompt", "response")
    encoded = examples.select(
        "doc_id",
        prompt.alias("prompt"),
        F.concat(response, vocabulary.end()).alias("response"),
    )
    return encoded.selectExpr(
        "doc_id",
        "concat(prompt, response) AS ids",
        f"""concat(rpad(X'', int(length(prompt) / {ID_BYTES}), X'00'),
                   rpad(X'', int(length(response) / {ID_BYTES}), X'01')) AS loss_mask""",
    )


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    ids_per_text = (
        tokenizer.encode(text.as_py(), add_special_tokens=False).ids for text in texts
    )
    return pa.array(
        [np.array(ids, "<u4").tobytes() for ids in ids_per_text], pa.binary()
    )


class _WordEncoder:
    """Encodes texts word by word with an LRU cache. Once broadcast, it persists for the worker's lifetime."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._separator = tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._recent = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.uint32())}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids_per_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = pc.multiply_checked(
            ids_per_word.offsets.take(words.offsets), pa.scalar(ID_BYTES, pa.int32())
        )
        buffers = [None, offsets.buffers()[1], ids_per_word.values.buffers()[1]]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words and cache them as the most recently used."""
        positions = pc.index_in(self._recent["word"], words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        use_word_ends = (
            pc.utf8_is_alpha(words.take(misses)).to_numpy(False) & self._ends_word.any()
        )
        alpha_misses = misses[use_word_ends]
        other_misses = misses[~use_word_ends]
        id_chunks = [
            *self._recent["ids"].filter(positions.is_valid()).chunks,
            *self._encode(words.take(alpha_misses), self._cut_at_word_ends),
            *self._encode(words.take(other_misses), self._cut_at_separators),
        ]
        ids = pa.concat_arrays(id_chunks).take(
            np.argsort(np.concatenate([hits, alpha_misses, other_misses]))
        )

        cache = pa.concat_tables(
            [
                pa.table({"word": words, "ids": ids}),
                self._recent.filter(positions.is_null()),
            ]
        )
        while cache.nbytes > _CACHE_BYTES:
            cache = cache[: len(cache) * 9 // 10]
        self._recent = cache.combine_chunks()
        return ids

    def _encode(
        self, words: pa.Array, encode_joined: Callable[[list[str]], pa.Array]
    ) -> Iterator[pa.Array]:
        """Encode each batch of words as one joined text, which is much faster than one text per word.

        Falls back to encoding words separately if the result does not split into one part per word.
        """
        texts = words.to_numpy(False).tolist()
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            parts = encode_joined(batch)
            yield (
                parts
                if len(parts) == len(batch)
                else pa.array(self._ids_of(batch), pa.list_(pa.uint32()))
            )

    def _cut_at_word_ends(self, words: list[str]) -> pa.Array:
        ids = np.array(self._ids_of([" ".join(words)])[0], np.uint32)
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1), ids
        )

    def _cut_at_separators(self, words: list[str]) -> pa.Array:
        ids = np.array(self._ids_of([_SEPARATOR.join([*words, ""])])[0], np.uint32)
        sep_idx = np.flatnonzero(np.isin(ids, self._separator, kind="sort"))
        return pa.ListArray.from_arrays(
            np.append(0, sep_idx - np.arange(len(sep_idx))), np.delete(ids, sep_idx)
        )

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        # Disable tokenizer parallelism by default, since a Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
