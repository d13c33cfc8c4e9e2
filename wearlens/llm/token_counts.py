"""Count SentencePiece tokens, skipping encoding for strings known to be a single token.

Before any text is read, the vocabulary is validated to ensure that no piece crosses a word boundary, and each
piece is encoded in isolation to check whether it yields a single token. Texts are then split into pre-tokens at
word boundaries. Pre-tokens in the single-token set count as one. The rest are deduplicated and encoded once per
batch.
"""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from wearlens.errors import InputError
from wearlens.llm.frames import with_computed_fields, records, utf8_bytes

# SentencePiece's whitespace marker. A literal occurrence in the input is also treated as a space.
_SPACE_MARK = "▁"
_MERGE_CHUNK_SIZE = 50_000


class TokenCounter:
    """Token counter for a validated model. Its size depends on the vocabulary, not on the corpus."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        # Most models add a dummy prefix space. Every pre-token then starts with one, which is stripped for encoding.
        prefix = processor.normalize("a").removesuffix("a")
        self._lead = b" " * len(prefix)
        pieces = processor.id_to_piece(list(range(len(processor))))
        all_chars = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
        probe = f"  {all_chars}  "
        if processor.normalize(probe) != prefix + probe.replace(" ", _SPACE_MARK):
            raise InputError(
                "The model rewrites its input, so its words cannot be counted one by one"
            )
        if _SPACE_MARK not in pieces or any(
            re.search(f"[^{_SPACE_MARK}]{_SPACE_MARK}", piece) for piece in pieces
        ):
            raise InputError(
                "The model's tokens can span words, so its words cannot be counted one by one"
            )
        candidates = [
            piece.replace(_SPACE_MARK, " ").encode()
            for piece in pieces
            if piece.startswith(prefix)
        ]
        candidates = pa.array(candidates, pa.binary())
        self.whole_tokens = candidates.filter(self._merged_lengths(candidates) == 1)

    @classmethod
    def from_file(cls, model_path: str | Path) -> "TokenCounter":
        return cls(Path(model_path).read_bytes())

    def count(self, texts: list[bytes]) -> np.ndarray:
        pre_tokens, offsets = self._pre_tokens(texts)
        encoded = pre_tokens.dictionary_encode()
        to_merge = pc.invert(pc.is_in(encoded.dictionary, self.whole_tokens))
        lengths = np.ones(len(encoded.dictionary), np.int64)
        lengths[to_merge.to_numpy(zero_copy_only=False)] = self._merged_lengths(
            encoded.dictionary.filter(to_merge)
        )
        return np.diff(
            np.concatenate([[0], np.cumsum(lengths[encoded.indices.to_numpy()])])[
                offsets
            ]
        )

    def _pre_tokens(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return all words with their leading spaces, and each text's word offset followed by the total count."""
        texts = [
            text and self._lead + text.replace(_SPACE_MARK.encode(), b" ")
            for text in texts
        ]
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        return words, np.searchsorted(offsets, text_offsets)

    def _merged_lengths(self, words: pa.Array) -> np.ndarray:
        """Return each word's token count. A lone leading space is encoded as empty text but counts as one token."""
        lengths = []
        stripped = pc.binary_replace_slice(words, 0, len(self._lead), b"")
        for start in range(0, len(stripped), _MERGE_CHUNK_SIZE):
            chunk = (
                stripped.slice(start, _MERGE_CHUNK_SIZE)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            lengths.extend(map(len, self._processor.encode(chunk, num_threads=1)))
        return np.maximum(np.array(lengths, np.int64), 1)


def count_tokens(
    documents_df: DataFrame, model_path: str | Path, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text excluding BOS and EOS tokens.

    Null and empty texts count as zero. Rows are counted independently, so duplicates and empty input need no
    special handling. An existing ``n_tokens`` column is replaced. The model file is read on the driver.
    """
    counter_bc = documents_df.sparkSession.sparkContext.broadcast(
        TokenCounter.from_file(model_path)
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        return records(n_tokens=pa.array(counter_bc.value.count(texts.to_pylist())))

    return with_computed_fields(
        documents_df, utf8_bytes(text), count_batch, "n_tokens long"
    )
