"""SentencePiece encoding and decoding of whole documents.

Texts are split into words at boundaries that no piece can span. Each block of documents emits requests
for its distinct words, the lattice segments each word once for all requesting blocks, and the results
are shuffled back to the blocks, which concatenate them. Neither texts nor word occurrences are
shuffled, so frequent words do not cause skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.blocks import PARTITION_SHIFT, TextBlocks
from shelfrank.llm.lattice import segment_words
from shelfrank.llm.piece_model import SPACE_MARK, PieceModel
from shelfrank.llm.words import (
    as_bytes,
    leading_bytes,
    iter_batch_slices,
    hash_slices,
    to_valid_text,
)
from shelfrank.session import get_task_count

# Words are deduplicated within regions of 2^7 input partitions and hashed into buckets (``lot``).
# This bounds both the requests per word and the bucket size, regardless of corpus size.
_REGION_BITS = 7
_NUM_BUCKETS = 512
# A word's lattice edges are a few hundred times its size, and each task sorts all the edges it generates.
_LATTICE_TASKS_PER_PARTITION = 8


def _find_word_boundaries(
    data: bytes, text_offsets: np.ndarray, model: PieceModel
) -> np.ndarray:
    """Return the start offset of each word in ``data``, followed by the end offset of the last word."""
    values = np.frombuffer(data, np.uint8)
    is_char_start = (values & 0xC0) != 0x80
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_char_start[1:]
        & ~model.joinable[(values[:-1].astype(np.uint16) << 8) | values[1:]]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary).astype(np.int32)


class _BlockVocabulary:
    """A block's distinct words and its dictionary-encoded texts.

    ``words`` is sorted by bucket (``lots``). Words longer than ``max_word_bytes`` are held separately
    in ``endless`` and indexed after ``words``.
    """

    def __init__(self, rows: pa.Table, model: PieceModel, max_word_bytes: int):
        chunks, self._first_words = [], []
        for batch_slice in iter_batch_slices(rows["text"]):
            texts = model.normalise(as_bytes(rows["text"][batch_slice]))
            data = b"".join(texts)
            text_offsets = np.cumsum([0, *map(len, texts)])
            word_offsets = _find_word_boundaries(data, text_offsets, model)
            buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
            chunks.append(
                pa.Array.from_buffers(
                    pa.string(), len(word_offsets) - 1, buffers
                ).dictionary_encode()
            )
            self._first_words.append(np.searchsorted(word_offsets, text_offsets))
        chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
        words = chunks[0].dictionary
        sizes = pc.binary_length(words).to_numpy().astype(np.int64)
        slices = words.buffers()[2].to_pybytes(), np.cumsum(sizes) - sizes, sizes
        buckets = np.where(
            sizes > max_word_bytes, _NUM_BUCKETS, hash_slices(*slices) % _NUM_BUCKETS
        ).astype(np.uint16)
        # Sort each bucket roughly alphabetically to improve shuffle compression.
        order = np.lexsort((leading_bytes(*slices).byteswap(), buckets))
        requested, oversized = np.split(
            order, [np.count_nonzero(buckets < _NUM_BUCKETS)]
        )
        self.words = words.take(requested)
        self.lots = buckets[requested].astype(np.int64)
        self.endless = words.take(oversized).to_pylist()
        self._places = np.argsort(order)
        self._codes = [chunk.indices.to_numpy() for chunk in chunks]

    def requests(self) -> pa.Table:
        """Return one row per bucket, with its words joined into a single string."""
        buckets, starts = np.unique(self.lots, return_index=True)
        word_lists = pa.ListArray.from_arrays(
            np.append(starts, len(self.words)).astype(np.int32), self.words
        )
        return pa.table(
            {"lot": buckets, "words": pc.binary_join(word_lists, SPACE_MARK)}
        )

    def spell(self, word_ids: pa.ListArray) -> list[pa.ListArray]:
        """Assemble each text's piece ids from the per-word ids and return them in chunks."""
        chunks = []
        for codes, first_words in zip(self._codes, self._first_words):
            ids_per_word = word_ids.take(self._places[codes])
            chunks.append(
                pa.ListArray.from_arrays(
                    ids_per_word.offsets.take(first_words), ids_per_word.values
                )
            )
        return chunks


def _resolve_word_ids(
    words: pa.Array, responses: pa.Table, model: PieceModel
) -> pa.ListArray:
    """Return each requested word's ids, using the model's fallback for out-of-vocabulary characters."""
    ids = pc.list_flatten(responses.sort_by("lot")["ids"]).to_numpy()
    oov_indices = np.flatnonzero(ids < 0)
    oov_chars = [chr(-1 - code).encode() for code in ids[oov_indices].tolist()]
    sizes = model.sizes[np.maximum(ids, 0)]
    sizes[oov_indices] = list(map(len, oov_chars))
    if model.byte_ids:
        ids = np.repeat(ids, np.where(ids < 0, sizes, 1))
        ids[ids < 0] = [model.byte_ids[byte] for byte in b"".join(oov_chars)]
        sizes = model.sizes[ids]
    else:
        ids = np.where(ids < 0, model.unknown_id, ids)
    ends = np.searchsorted(
        np.cumsum(sizes), np.cumsum(pc.binary_length(words)), "right"
    )
    return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)


def _collapse_unknown_ids(id_lists: pa.ListArray, unknown_id: int) -> pa.ListArray:
    """Keep one id for each run of unknown characters."""
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    keep_mask = np.append((ids != unknown_id) | (np.roll(ids, 1) != unknown_id), True)
    keep_mask[offsets] = True
    return pa.ListArray.from_arrays(
        (np.cumsum(keep_mask) - 1)[offsets].astype(np.int32), ids[keep_mask[:-1]]
    )


def _segment_requests(requests: DataFrame, model: PieceModel) -> DataFrame:
    """Return one flat list of ``ids`` for each request's words. All steps share a single shuffle."""
    region_sql = f"shiftright(block, {PARTITION_SHIFT + _REGION_BITS})"
    n_tasks = _LATTICE_TASKS_PER_PARTITION * get_task_count(requests.sparkSession)
    bucketed = requests.withColumn(
        "lot", F.expr(f"{region_sql} * {_NUM_BUCKETS} + lot")
    ).repartition(n_tasks, "lot")
    word_requests = bucketed.selectExpr(
        "block", "lot", f"posexplode(split(words, '{SPACE_MARK}')) AS (place, word)"
    )
    words = word_requests.groupBy("lot", "word").agg(
        F.expr("collect_list(struct(block, place)) AS askers")
    )
    segmented = segment_words(words, model, ["lot"], ["askers"])
    word_responses = segmented.selectExpr("lot", "ids", "inline_outer(askers)")
    responses = word_responses.groupBy("block", "lot").agg(
        F.expr("sort_array(collect_list(struct(place, ids))) AS words")
    )
    return responses.selectExpr("block", "lot", "flatten(words.ids) AS ids")


def encode(
    docs: DataFrame,
    model: PieceModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_word_bytes: int = 512,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return each row's id, the piece ``ids`` of its full text, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. This holds unless the model
    normalises the text, lacks a character, or the text contains U+2581, which is read as a space. Null
    text is treated as empty and has no ids. Strings such as ``<s>`` are ordinary text. Rows with null or
    duplicate ids are encoded like any other, extra columns are ignored, and empty input returns no rows.

    The ids match those of the SentencePiece library. Lattice cost is quadratic in word length, so a run
    longer than ``max_word_bytes`` with no possible boundary, such as one repeated letter, falls back to
    that library. ``block_bytes`` is how much text a task holds in memory at once. Neither parameter
    affects the result.
    """
    rows = docs.select(F.col(id_col).alias("id"), to_valid_text(text_col).alias("text"))
    blocks = TextBlocks(rows, block_bytes)

    def build_requests(block: pa.Table) -> pa.Table:
        return _BlockVocabulary(block, model, max_word_bytes).requests()

    def encode_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        vocabulary = _BlockVocabulary(block, model, max_word_bytes)
        oversized_ids = pa.array(
            model.encode_whole(vocabulary.endless), pa.list_(pa.int32())
        )
        chunks = vocabulary.spell(
            pa.concat_arrays(
                [_resolve_word_ids(vocabulary.words, responses, model), oversized_ids]
            )
        )
        if not model.byte_ids:
            chunks = [
                _collapse_unknown_ids(chunk, model.unknown_id) for chunk in chunks
            ]
        decoded = (text for chunk in chunks for text in model.decode(chunk))
        round_trip = [
            text == source.as_py() for text, source in zip(decoded, block["text"])
        ]
        return pa.table(
            {
                "id": block["id"],
                "ids": pa.chunked_array(chunks),
                "round_trip": round_trip,
            }
        )

    responses = _segment_requests(
        blocks.map(build_requests, "lot bigint, words string"), model
    )
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, round_trip boolean"
    return blocks.map_with(responses, encode_block, schema).select(
        F.col("id").alias(id_col),
        "ids",
        F.expr("bigint(size(ids)) AS n_tokens"),
        "round_trip",
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode a list of ids to text; null decodes to an empty string. See ``PieceModel.decode``."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(model.decode(id_lists), pa.string())

    return F.arrow_udf(decode_batch, "string")(ids)
