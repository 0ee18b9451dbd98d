"""Byte-pair encoding with a memory-mapped lexicon, matching the ``tokenizers`` library's ids.

Frequent words are encoded once and compiled with their token ids into a minimal transducer. Each
executor fetches that file once, and its Python workers share it through memory mapping. Words
missing from the transducer fall back to exact BPE merging, so the lexicon only affects speed.

Token ids are stored as ``binary``: little-endian uint32 values, the format training jobs read.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, length, lit

from marketlake.llm.batches import chunked_udf, count_terms, readable
from marketlake.llm.merges import BpeMerger
from marketlake.llm.pretokens import BYTE_TO_CHAR, SPECIAL, Pretokenizer, letter_bytes
from marketlake.llm.ragged import (
    get_bytes_and_offsets,
    gather_and_concat,
    build_list_array,
    scatter_parts,
    build_string_array,
)
from marketlake.llm.rows import take_ordered
from marketlake.llm.storage import distribute
from marketlake.llm.transducer import Transducer

ID_BYTES = 4
MAX_LEXICON_WORD_BYTES = 64


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _read_tokenizer(path: str) -> tuple[dict, dict]:
    """Read a tokenizer's settings and model, rejecting options that would change the token ids."""
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    model = settings.pop("model")
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or '"ByteLevel"' not in json.dumps(settings["pre_tokenizer"])
        or (settings["decoder"] and settings["decoder"]["type"] != "ByteLevel")
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in settings["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return settings, model


def _build_merge_arrays(model: dict) -> dict[str, np.ndarray]:
    vocab = model["vocab"]
    suffixes = ("", model["end_of_word_suffix"] or "")
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return {
        "byte_ids": np.array(
            [vocab[char + suffix] for suffix in suffixes for char in BYTE_TO_CHAR]
        ),
        "pairs": np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        ),
        "merged": np.array([vocab[left + right] for left, right in merges], np.int64),
    }


def get_frequent_words(docs: DataFrame, path: str, limit: int = 100_000) -> list[bytes]:
    """Return the ``limit`` most frequent words, as pre-tokenized by the tokenizer at ``path``."""
    settings, _ = _read_tokenizer(path)

    def count_words(chunk: pa.RecordBatch):
        pretokens = Pretokenizer(settings).split(chunk["text"])
        return pretokens.words, pretokens.counts()

    texts = docs.select(readable("text").alias("text"))
    counts = count_terms(texts, count_words, ["uses"], "binary")
    candidates = counts.filter(length("term") <= MAX_LEXICON_WORD_BYTES)
    return [
        bytes(row.term) for row in take_ordered(candidates, limit, desc("uses"), "term")
    ]


def compile_lexicon(path: str, words: list[bytes] | None = None) -> bytes:
    """Serialize the encoding and decoding tables and a transducer for ``words`` as an Arrow file.

    ``words`` defaults to the words that are single tokens, which are the most frequent words in
    the tokenizer's training corpus.
    """
    settings, model = _read_tokenizer(path)
    if words is None:
        suffix = model["end_of_word_suffix"] or ""
        words = [
            letter_bytes(t.removesuffix(suffix))
            for t in model["vocab"]
            if t.endswith(suffix)
        ]
    words = [word for word in words if 0 < len(word) <= MAX_LEXICON_WORD_BYTES]
    special_tokens = {
        token["content"]: token["id"] for token in settings["added_tokens"]
    }

    merges = _build_merge_arrays(model)
    lexicon = dict(
        zip(words, BpeMerger(**merges).merge(pa.array(words, pa.binary())).to_pylist())
    )
    lexicon |= {
        SPECIAL + token.encode(): [token_id]
        for token, token_id in special_tokens.items()
    }

    to_bytes = letter_bytes if settings["decoder"] else str.encode
    id_to_bytes = {
        token_id: to_bytes(token) for token, token_id in model["vocab"].items()
    }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in special_tokens.items()
    }
    token_bytes = [
        id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)
    ]

    arrays = Transducer.compile(lexicon)._asdict() | merges | {"spellings": token_bytes}
    columns = {
        name: build_list_array(pa.array(array), [0, len(array)])
        for name, array in arrays.items()
    }
    batch = pa.record_batch(columns, metadata={"settings": json.dumps(settings)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


class MappedLexicon:
    """A memory-mapped lexicon file produced by ``compile_lexicon``."""

    def __init__(self, path: str):
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        settings = json.loads(batch.schema.metadata[b"settings"])

        def get_views(*names: str) -> list[np.ndarray]:
            return [batch[name].values.to_numpy(zero_copy_only=True) for name in names]

        self.transducer = Transducer(*get_views(*Transducer._fields))
        self._merger = BpeMerger(*get_views("byte_ids", "pairs", "merged"))
        self._splitter = Pretokenizer(settings)
        self._spellings = batch["spellings"].values
        self._separator = b"" if settings["decoder"] else b" "

    def encode(self, texts: pa.Array) -> pa.Array:
        pretokens = self._splitter.split(texts)
        is_known, known_ids = self.transducer.translate(pretokens.words)
        ids_by_word = scatter_parts(
            (np.flatnonzero(is_known), known_ids),
            (
                np.flatnonzero(~is_known),
                self._merger.merge(pretokens.words.filter(~is_known)),
            ),
        )
        ids_by_segment = gather_and_concat(
            ids_by_word, pretokens.word_ids, pretokens.segment_offsets
        )
        ids_by_text = gather_and_concat(
            ids_by_segment, pretokens.segment_ids, pretokens.text_offsets
        )
        ids = ids_by_text.values.to_numpy().astype("<u4")
        return build_string_array(
            ids, ids_by_text.offsets.to_numpy() * ID_BYTES, pa.binary()
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(packed_ids)
        tokens = build_list_array(
            self._spellings.take(data.view("<u4")), offsets // ID_BYTES
        )
        texts = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])


@lru_cache(maxsize=2)
def _load_lexicon(file_name: str) -> MappedLexicon:
    return MappedLexicon(SparkFiles.get(file_name))


@dataclass(frozen=True)
class Codec:
    """Column expressions to encode and decode. NULL is treated as empty; nothing is truncated."""

    file_name: str

    @classmethod
    def compile(
        cls, spark: SparkSession, path: str, words: list[bytes] | None = None
    ) -> Codec:
        """Compile the tokenizer and distribute it to executors. Only the driver reads ``path``."""
        return cls(distribute(spark, compile_lexicon(path, words), ".lexicon"))

    def _column(self, method, result_type: str, input_col: Column) -> Column:
        return chunked_udf(
            lambda chunk: method(_load_lexicon(self.file_name), chunk),
            result_type,
            input_col,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode ``text`` as token ids. Special tokens in it are recognized, but none are added."""
        return self._column(MappedLexicon.encode, "binary", readable(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode ``ids`` to text, including special tokens. Unknown ids raise an error."""
        return self._column(MappedLexicon.decode, "string", coalesce(ids, lit(b"")))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode ``text`` in one pass, returning a struct of ``ids`` and ``decoded``."""
        result_type = "struct<ids: binary, decoded: string>"
        return self._column(MappedLexicon.round_trip, result_type, readable(text))


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids packed in the binary column."""
    return (length(ids) / ID_BYTES).cast("long")
