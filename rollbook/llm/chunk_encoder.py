"""Content-defined chunking, and exact reassembly of a text's tokens from per-chunk tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollbook.llm.texts import TextBuffer, rolling_hashes

_HASH_WINDOW_BYTES = 16
_MEAN_CHUNK_BYTES = 512
_LOOK_BACK_BYTES = 64
_BYTES_PER_STEP = 1 << 16
_MAX_CACHED_WORDS = 1_000_000
# Uncached words are encoded in batches, delimited by a separator that rarely occurs in text.
_WORDS_PER_CALL = 256
_SEPARATOR = b" \x7f "
_WORD_END = re.compile(rb"[!-~] ")
_LAST_WORD_END = re.compile(rb".*[!-~] ", re.DOTALL)


def split_into_chunks(texts: TextBuffer) -> list[list[bytes]]:
    """Split each text where the rolling hash of the preceding bytes falls below a threshold.

    Boundaries depend only on local content, so a passage splits the same way in every text that
    contains it. A boundary may split a word but not a UTF-8 character. It must also closely follow
    the end of a word, which limits how much text is re-encoded when the chunks are merged.
    """
    candidates = (
        np.concatenate(list(_find_boundary_candidates(texts.data))) + _HASH_WINDOW_BYTES
    )
    candidates_by_text = np.split(
        candidates, np.searchsorted(candidates, texts.offsets[1:-1])
    )
    chunks = []
    for text, offset, positions in zip(
        texts.items, texts.offsets, candidates_by_text, strict=False
    ):
        boundaries = [
            boundary
            for boundary in (positions - offset).tolist()
            if _LOOK_BACK_BYTES <= boundary < len(text)
            and text[boundary] & 0xC0 != 0x80
            and _WORD_END.search(text, boundary - _LOOK_BACK_BYTES, boundary)
        ]
        chunks.append(
            [text[start:stop] for start, stop in pairwise([0, *boundaries, len(text)])]
        )
    return chunks


def _find_boundary_candidates(data: bytes) -> Iterator[np.ndarray]:
    for offset in range(0, len(data), _BYTES_PER_STEP):
        block = data[offset : offset + _BYTES_PER_STEP + _HASH_WINDOW_BYTES - 1]
        hashes = rolling_hashes(block, _HASH_WINDOW_BYTES)
        yield offset + np.flatnonzero(hashes < 2**64 // _MEAN_CHUNK_BYTES)


class ChunkEncoder:
    """Wraps a tokenizer that never merges across word boundaries and adds nothing to its input.

    Tokens are stored as the raw bytes of an ``id_type`` array for fast concatenation and comparison.
    """

    def __init__(self, tokenizer_json: str):
        # A task has one core, and each tokenizer thread would retain its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        max_id = max(self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        # If the tokenizer discards whitespace, tokens can be cached per word.
        self._drops_space = self._tokens(b"a\t \nb") == self._tokens(
            b"a"
        ) + self._tokens(b"b")
        self._separator = np.frombuffer(self._tokens(_SEPARATOR), self.id_type)
        self._words = self._word_tokens = pa.array([], pa.binary())

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Tokenize each text independently."""
        if not (self._drops_space and len(self._separator)):
            return list(map(self._tokens, texts))
        words_by_text = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        # Put cached words first so they keep their dictionary indices and new words are appended.
        n_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, words_by_text.flatten().view(pa.binary())]
        )
        words = words.dictionary_encode()
        new_tokens = (
            self._encode_words(words.dictionary[start : start + _WORDS_PER_CALL])
            for start in range(n_cached, len(words.dictionary), _WORDS_PER_CALL)
        )
        tokens = pa.concat_arrays([self._word_tokens, *new_tokens])
        self._words = words.dictionary[:_MAX_CACHED_WORDS]
        self._word_tokens = tokens[:_MAX_CACHED_WORDS]
        tokens_by_text = pa.ListArray.from_arrays(
            words_by_text.offsets, tokens.take(words.indices[n_cached:])
        )
        return pc.binary_join(tokens_by_text, b"").to_pylist()

    def join(
        self, chunks_by_text: Sequence[Sequence[bytes]], tokens: Sequence[bytes]
    ) -> list[bytes]:
        """Merge per-chunk ``tokens``, given in chunk order, into one token sequence per text.

        The words around each boundary are re-encoded: the left side, the right side, and both
        together. The new tokens replace the old if each side matches its chunk's tokens and the
        combined span matches them at both ends. Otherwise the text is retried with more context.
        """
        token_iter = iter(tokens)
        pending = {
            i: (chunks, [next(token_iter) for _ in chunks])
            for i, chunks in enumerate(chunks_by_text)
        }
        tokens_by_text, context_words = {}, 2
        while pending:
            spans_by_text = {
                i: _BoundarySpans(*entry, context_words) for i, entry in pending.items()
            }
            encoded = iter(
                self.encode(
                    [part for spans in spans_by_text.values() for part in spans.parts]
                )
            )
            for i, spans in spans_by_text.items():
                part_tokens = [next(encoded) for _ in spans.parts]
                if (
                    merged := spans.mend(part_tokens, self.id_type.itemsize)
                ) is not None:
                    tokens_by_text[i] = merged
                    del pending[i]
            context_words *= 4
        return [tokens_by_text[i] for i in range(len(chunks_by_text))]

    def _tokens(self, text: bytes) -> bytes:
        batch = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        return np.array(encoding.ids, self.id_type).tobytes()

    def _encode_words(self, batch: pa.Array) -> pa.Array:
        words = batch.to_numpy(zero_copy_only=False)
        ids = np.frombuffer(self._tokens(_SEPARATOR.join([*words, b""])), self.id_type)
        is_separator = ids == self._separator[0]
        if len(self._separator) > 1 or np.count_nonzero(is_separator) != len(words):
            return pa.array(map(self._tokens, words), pa.binary())
        stops = np.flatnonzero(is_separator) - np.arange(len(words))
        offsets = np.append(0, stops * ids.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids[~is_separator])]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


class _BoundarySpans:
    """The word-aligned spans to re-encode around the chunk boundaries of one text.

    Each span extends ``context_words`` word endings to either side of a boundary. Overlapping
    spans are merged, and each is stored in ``_seams`` as ``[start, *boundaries, stop]``.
    """

    def __init__(
        self, chunks: Sequence[bytes], tokens: Sequence[bytes], context_words: int
    ):
        self._tokens = tokens
        self._seams: list[list[int]] = []
        text, boundary = b"".join(chunks), 0
        self._length = len(text)
        for chunk in chunks[:-1]:
            start = stop = boundary = boundary + len(chunk)
            for _ in range(context_words):
                prev_word_end = _LAST_WORD_END.match(text, boundary - len(chunk), start)
                next_word_end = _WORD_END.search(text, stop)
                start = prev_word_end.end() - 1 if prev_word_end else 0
                stop = next_word_end.end() - 1 if next_word_end else len(text)
            if self._seams and start < self._seams[-1][-1]:
                self._seams[-1][-1:] = boundary, stop
            else:
                self._seams.append([start, boundary, stop])
        # For each span: its full text, followed by its pieces split at the chunk boundaries.
        self.parts = [
            text[start:stop]
            for span in self._seams
            for start, stop in ((span[0], span[-1]), *pairwise(span))
        ]

    def mend(self, part_tokens: Sequence[bytes], itemsize: int) -> bytes | None:
        """Splice the re-encoded spans into the chunk tokens, or return None on any mismatch."""
        merged = []
        remainder = self._tokens[0]
        chunk_idx = 0
        part_idx = 0
        for span in self._seams:
            combined, left, *_, right = part_tokens[part_idx : part_idx + len(span)]
            part_idx = part_idx + len(span)
            chunk_idx = chunk_idx + len(span) - 2
            next_tokens = self._tokens[chunk_idx]
            if not (
                remainder.endswith(left)
                and next_tokens.startswith(right)
                and (span[0] == 0 or combined[:itemsize] == left[:itemsize])
                and (
                    span[-1] == self._length
                    or combined[-itemsize:] == right[-itemsize:]
                )
            ):
                return None
            merged += remainder[: len(remainder) - len(left)], combined
            remainder = next_tokens[len(right) :]
        return b"".join([*merged, remainder])
