"""Byte-level byte-pair encoding (BPE): encode text to token ids and decode ids back to text."""

import base64
import hashlib
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wearlens.llm.bpe_transducer import Transducer
from wearlens.llm.frames import with_computed_fields, records, utf8_bytes
from wearlens.llm.utf8_stream import Utf8Stream

# Standard byte-level pre-tokenization: English contractions and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PRE_TOKENS = 170_000
_MAX_CACHED_LENGTH = 40
_ID_BATCH_SIZE = 4096


def read_ranks(ranks_path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file. Each line holds a base64-encoded token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(ranks_path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _PreTokenCache(dict):
    """Bounded cache of transducer output for recently seen short pre-tokens."""

    def __init__(self, transducer: Transducer):
        self._transducer = transducer

    def __missing__(self, pre_token: str) -> bytes:
        packed_ids = self._transducer.encode(pre_token.encode())
        if len(self) >= _MAX_CACHED_PRE_TOKENS:
            self.clear()
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token] = packed_ids
        return packed_ids


class Encoder:
    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self._split = regex.compile(split_pattern)
        self._packed = _PreTokenCache(Transducer(ranks))

    def encode(self, text: str) -> np.ndarray:
        pre_tokens = self._split.findall(text, concurrent=False)
        return np.frombuffer(b"".join(map(self._packed.__getitem__, pre_tokens)), "<i4")

    def encode_all(self, texts: pa.BinaryArray) -> list[np.ndarray]:
        return [self.encode(text.as_py().decode(errors="replace")) for text in texts]


class Decoder:
    """Decodes token ids to text. Out-of-vocabulary ids decode to U+FFFD."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = ["�".encode()] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = np.array(tokens, object)

    def stream(self, id_batches: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the characters completed by each batch of ids, then flush any incomplete UTF-8 sequence."""
        utf8_stream = Utf8Stream()
        for ids in id_batches:
            indices = np.minimum(
                np.asarray(ids, np.int64).view(np.uint64), len(self._tokens) - 1
            )
            yield utf8_stream.feed(b"".join(self._tokens[indices].tolist()))
        yield utf8_stream.finish()

    def decode(self, ids: Sequence[int]) -> str:
        return "".join(
            self.stream(
                ids[start : start + _ID_BATCH_SIZE]
                for start in range(0, len(ids), _ID_BATCH_SIZE)
            )
        )


def _ids_from_arrow(id_lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each row's ids to a NumPy array. Null lists become empty arrays and null ids become -1."""
    lengths = pc.fill_null(id_lists.value_lengths(), 0).to_numpy()
    return np.split(
        pc.fill_null(id_lists.flatten(), -1).to_numpy(), np.cumsum(lengths)
    )[:-1]


def _ids_to_arrow(id_arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, id_arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(id_arrays), "<i4"))


def encode_texts(
    df: DataFrame,
    ranks_path: str | Path,
    split_pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize the full text into a ``token_ids`` column, encoding each pattern match independently.

    There are no special tokens. Null and empty texts produce no ids. Runtime is linear even for text without spaces.
    Rows are processed independently, and an existing ``token_ids`` column is replaced. The vocabulary is read on the
    driver; each Python worker determinises its own copy of the transducer and reuses it across tasks.
    """
    broadcast_encoder = df.sparkSession.sparkContext.broadcast(
        Encoder(read_ranks(ranks_path), split_pattern)
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        return records(
            token_ids=_ids_to_arrow(broadcast_encoder.value.encode_all(texts))
        )

    return with_computed_fields(
        df, utf8_bytes(text_col), encode_batch, "token_ids array<int>"
    )


def decode_ids(
    df: DataFrame, ranks_path: str | Path, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded_text`` column, reversing ``encode_texts``.

    Null or empty lists decode to an empty string. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD. Rows are
    processed independently, and an existing ``decoded_text`` column is replaced.
    """
    broadcast_decoder = df.sparkSession.sparkContext.broadcast(
        Decoder(read_ranks(ranks_path))
    )

    def decode_batch(ids: pa.Array) -> pa.Array:
        return records(
            decoded_text=pa.array(
                map(broadcast_decoder.value.decode, _ids_from_arrow(ids)), pa.string()
            )
        )

    return with_computed_fields(df, col(ids_col), decode_batch, "decoded_text string")


def encode_and_decode(
    df: DataFrame,
    ranks_path: str | Path,
    split_pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Encode and decode in one pass, also adding ``ids_sha256``, the hash of the ids as little-endian 32-bit integers.

    Chaining ``encode_texts`` and ``decode_ids`` uses two Python workers per task. They swap roles between tasks, so
    each ends up building the transducer. This function runs both steps in a single worker.
    """
    ranks = read_ranks(ranks_path)
    broadcast_codec = df.sparkSession.sparkContext.broadcast(
        (Encoder(ranks, split_pattern), Decoder(ranks))
    )

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        encoder, decoder = broadcast_codec.value
        id_arrays = encoder.encode_all(texts)
        return records(
            token_ids=_ids_to_arrow(id_arrays),
            ids_sha256=pa.array(
                [hashlib.sha256(ids).hexdigest() for ids in id_arrays], pa.string()
            ),
            decoded_text=pa.array(
                [decoder.decode(ids).encode() for ids in id_arrays], pa.string()
            ),
        )

    return with_computed_fields(
        df,
        utf8_bytes(text_col),
        round_trip_batch,
        "token_ids array<int>, ids_sha256 string, decoded_text string",
    )
