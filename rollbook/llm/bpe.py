"""BPE encoding with chunk-level deduplication across documents, and BPE decoding.

Texts are split into content-defined chunks, and chunk digests are counted across the corpus. Each
shared chunk is encoded once, from one representative document. Every document then looks up the
tokens of its shared chunks, encodes the remaining chunks, and re-encodes the chunk boundaries, so
the result is identical to tokenizing the whole text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from rollbook.functions.rules import unique_column_name
from rollbook.llm.arrays import (
    bounded_slices,
    from_list_array,
    counts_to_offsets,
    to_list_array,
    to_struct_array,
)
from rollbook.llm.chunk_encoder import ChunkEncoder, split_into_chunks
from rollbook.llm.frames import with_lookup_columns
from rollbook.llm.texts import TextBuffer, map_text_blocks, iter_text_blocks
from rollbook.operators.crowds import SkewedKeys
from rollbook.sources.scratch import write_scratch_table, scoped_scratch_tables

_ENCODED_CHUNKS = pa.list_(pa.struct({"digest": pa.binary(), "tokens": pa.binary()}))
_COMPRESSED_BYTES_PER_STEP = 1 << 20
_IDS_PER_STEP = 1 << 18


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a ``token_ids`` column with the tokenized text, without adding special tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that is read on the driver. Its truncation and
    padding settings are ignored. Null or empty text produces no tokens.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    key_col = unique_column_name(documents, "_key")
    compressed_col = unique_column_name(documents, "_packed")
    # Compress the text for the shuffle; the emptied text column only preserves nulls.
    compressed_docs = documents.withColumns(
        {
            key_col: _document_join_key(),
            compressed_col: map_text_blocks(_compress_texts, "binary"),
            "text": F.substring("text", 1, 0),
        }
    )

    @F.arrow_udf("array<int>")
    def assemble_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = ChunkEncoder(tokenizer_json)
        for texts, shared_chunks in batches:
            for rows, block in iter_text_blocks(texts, _COMPRESSED_BYTES_PER_STEP):
                yield _assemble_token_ids(
                    encoder, _decompress_texts(block), shared_chunks[rows].flatten()
                )

    text = map_text_blocks(
        lambda block: pa.array(_decompress_texts(block).items, pa.binary()),
        "binary",
        compressed_col,
    )
    return with_lookup_columns(
        compressed_docs,
        _force_stage_boundary(_encode_shared_chunks(documents, tokenizer_json)),
        {"holder": F.col(key_col)},
        lambda match: {
            "text": F.concat("text", text.cast("string")),
            "token_ids": assemble_tokens(compressed_col, match["chunks"]),
        },
    ).drop(key_col, compressed_col)


def decode(token_ids: str, tokenizer_file: str) -> Column:
    """Decode a column of token IDs to text, including special tokens.

    Null decodes to an empty string, and out-of-vocabulary IDs are skipped.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(tokenizer_json)
        for ids in _iter_id_batches(batches):
            yield decoder.decode(*from_list_array(ids))

    return decode_batches(token_ids)


def round_trip_summary(
    token_ids: str, tokenizer_file: str, keep_ids: bool = False
) -> Column:
    """Return a struct with the token count and checksums for comparing two runs.

    The fields are ``n_tokens``, ``ids_sha256`` (over the IDs as little-endian 32-bit integers),
    ``decoded_sha256`` (over the output of ``decode``) and, if ``keep_ids`` is set, ``token_ids``.

    When this is the only consumer of ``encode``'s output, both run in the same Python worker, so
    neither the IDs nor the decoded texts pass through the JVM in between.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"

    @F.arrow_udf(schema + ", token_ids array<int>" * keep_ids)
    def summarize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(tokenizer_json)
        for block in _iter_id_batches(batches):
            ids, offsets = from_list_array(block)
            decoded = decoder.decode(ids, offsets).view(pa.binary()).to_pylist()
            yield to_struct_array(
                n_tokens=np.diff(offsets),
                ids_sha256=_sha256(np.split(ids.astype("<u4"), offsets[1:-1])),
                decoded_sha256=_sha256(decoded),
                **({"token_ids": block} if keep_ids else {}),
            )

    return summarize_batches(token_ids)


def _iter_id_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for rows in bounded_slices(
            batch.value_lengths().fill_null(0).to_numpy(), _IDS_PER_STEP
        ):
            yield batch[rows]


def _sha256(contents: list) -> pa.Array:
    return pa.array(
        [hashlib.sha256(content).hexdigest() for content in contents], pa.string()
    )


def _document_join_key() -> Column:
    """Return the join key for chunk lookups. Collisions are harmless, as chunks match by digest."""
    return F.xxhash64("doc_id", "text")


def _force_stage_boundary(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to keep compression and encoding in separate stages.

    A broadcast join would run both in one task, doubling the number of Python workers.
    """
    return df.hint("merge")


def _compress_texts(texts: TextBuffer) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, texts.items), pa.binary()
    )


def _decompress_texts(compressed: TextBuffer) -> TextBuffer:
    return TextBuffer(
        list(map(zstandard.ZstdDecompressor().decompress, compressed.items))
    )


def _encode_shared_chunks(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode shared chunks once and return (digest, tokens) ``chunks`` per ``holder`` key."""

    @F.arrow_udf("array<struct<digest: binary, tokens: binary>>")
    def encode_assigned(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = ChunkEncoder(tokenizer_json)
        for texts, digests in batches:
            for rows, block in iter_text_blocks(texts, _COMPRESSED_BYTES_PER_STEP):
                yield _encode_selected_chunks(
                    encoder, _decompress_texts(block), digests[rows].to_pylist()
                )

    texts = documents.select(_document_join_key().alias("holder"), "text")
    with scoped_scratch_tables(documents.sparkSession) as materialize:
        digests = F.explode(map_text_blocks(_chunk_digests, "array<binary>")).alias(
            "digest"
        )
        doc_digests = materialize(texts.select("holder", digests))
        digest_counts = doc_digests.groupBy("digest").agg(
            F.min("holder").alias("holder"), F.count("*").alias("n")
        )
        shared_digests = materialize(digest_counts.filter("n > 1"))
        assignments = shared_digests.groupBy("holder").agg(
            F.collect_list("digest").alias("digests")
        )
        compressed_docs = texts.select(
            "holder", map_text_blocks(_compress_texts, "binary").alias("packed")
        )
        assigned_docs = compressed_docs.join(
            _force_stage_boundary(assignments), "holder"
        ).dropDuplicates(["holder"])
        encoded_chunks = write_scratch_table(
            assigned_docs.select(F.inline(encode_assigned("packed", "digests")))
        )
        skewed_keys = SkewedKeys(shared_digests, ["digest"], "n")
        chunk_refs = write_scratch_table(
            skewed_keys.join(doc_digests, shared_digests.select("digest"), "semi")
        )
    chunks = F.collect_list(F.struct("digest", "tokens")).alias("chunks")
    return (
        skewed_keys.join(chunk_refs.distinct(), encoded_chunks)
        .groupBy("holder")
        .agg(chunks)
    )


def _chunk_digests(texts: TextBuffer) -> pa.Array:
    digests_by_text = [
        sorted(set(map(xxh3_128_digest, chunks))) for chunks in split_into_chunks(texts)
    ]
    return pa.array(digests_by_text, pa.list_(pa.binary()))


def _encode_selected_chunks(
    encoder: ChunkEncoder, texts: TextBuffer, digests_by_text: list[list[bytes]]
) -> pa.Array:
    chunks = {
        xxh3_128_digest(chunk): chunk
        for chunk in chain.from_iterable(split_into_chunks(texts))
    }
    digests_by_text = [
        [digest for digest in digests if digest in chunks]
        for digests in digests_by_text
    ]
    tokens = iter(
        encoder.encode(
            [chunks[digest] for digest in chain.from_iterable(digests_by_text)]
        )
    )
    encoded = [
        [(digest, next(tokens)) for digest in digests] for digests in digests_by_text
    ]
    return pa.array(encoded, _ENCODED_CHUNKS)


def _assemble_token_ids(
    encoder: ChunkEncoder, texts: TextBuffer, shared_chunks: pa.StructArray
) -> pa.Array:
    tokens = dict(
        zip(*(field.to_pylist() for field in shared_chunks.flatten()), strict=True)
    )
    chunks_by_text = split_into_chunks(texts)
    chunks = [
        (xxh3_128_digest(chunk), chunk) for chunk in chain.from_iterable(chunks_by_text)
    ]
    unencoded = {digest: chunk for digest, chunk in chunks if digest not in tokens}
    tokens.update(zip(unencoded, encoder.encode(list(unencoded.values())), strict=True))
    tokens_by_text = encoder.join(
        chunks_by_text, [tokens[digest] for digest, _ in chunks]
    )
    counts = np.fromiter(map(len, tokens_by_text), np.int64) // encoder.id_type.itemsize
    ids = np.frombuffer(b"".join(tokens_by_text), encoder.id_type)
    return to_list_array(ids.astype(np.int32), counts_to_offsets(counts))


class _Decoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(n_ids + 1)), pa.string()
        )
        self._is_known = self._tokens.is_valid().to_numpy(zero_copy_only=False)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        valid_indices = np.flatnonzero(
            self._is_known[np.clip(ids, -1, len(self._tokens) - 1)]
        )
        id_lists = to_list_array(
            ids[valid_indices], np.searchsorted(valid_indices, offsets)
        )
        if self._tokenizer.decoder is not None:
            decode_one = partial(self._tokenizer.decode, skip_special_tokens=False)
            return pa.array(map(decode_one, id_lists.to_pylist()), pa.string())
        # Without a decoder, the tokenizer joins tokens with spaces, which Arrow does much faster.
        tokens = pa.ListArray.from_arrays(
            id_lists.offsets, self._tokens.take(id_lists.values)
        )
        return pc.binary_join(tokens, " ")
