"""Tests for product text embeddings. The vocabulary and the transformer are synthetic."""

import re
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import models

from shelfrank.operators.catalogue import build_product_text_chunks, build_product_texts
from shelfrank.operators.ordering import top_n_per_group
from shelfrank.queries.dataset import Dataset
from tests.support import TINY_LIMITS, settings

REVIEWS_SCHEMA = (
    "review_id bigint, product_id string, review_content string, category string"
)
VOCABULARY = [
    "[PAD]",
    "[UNK]",
    "[CLS]",
    "[SEP]",
    "good",
    "stur",
    "##dy",
    "!",
    "home",
    "lid",
]


def test_text_chunks_concatenate_to_full_text(spark, awkward_dir):
    reviews = Dataset(spark, awkward_dir).reviews
    with settings(spark, TINY_LIMITS):
        chunks = build_product_text_chunks(reviews, 7).toPandas().sort_values("part_no")
    assert chunks.part_no.max() > 3
    assert chunks.groupby("product_id").part_text.agg("".join).to_dict() == dict(
        build_product_texts(reviews).collect()
    )
    assert chunks.part_no.equals(chunks.groupby("product_id").cumcount() + 1)
    assert (chunks[chunks.duplicated("product_id", keep="last")].part_length == 7).all()


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message. Sufficient for writing an ONNX file."""

    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + encode_varint(number >> 7)
        )

    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def build_summing_model(embedding_table: np.ndarray) -> bytes:
    """Build an ONNX model that outputs each token's embedding plus the sum of all unmasked token embeddings."""

    def make_node(op_type, inputs, output, *extra_fields):
        return 1, encode_protobuf(
            *((1, name) for name in inputs), (2, output), (4, op_type), *extra_fields
        )

    def make_initializer(name, values, dtype):
        return 5, encode_protobuf(
            *((1, size) for size in values.shape),
            (2, dtype),
            (8, name),
            (9, values.tobytes())
        )

    def make_value_info(field_number, name, dtype):
        return field_number, encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, dtype)))))
        )

    float32, int64 = 1, 7
    graph = encode_protobuf(
        make_node("Gather", ["table", "input_ids"], "vectors"),
        make_node(
            "Cast",
            ["attention_mask"],
            "mask",
            (5, encode_protobuf((1, "to"), (3, float32), (20, 2))),
        ),
        make_node("Unsqueeze", ["mask", "axis"], "weights"),
        make_node("MatMul", ["weights", "vectors"], "context"),
        make_node("Add", ["vectors", "context"], "states"),
        (2, "summing"),
        make_initializer("table", embedding_table, float32),
        make_initializer("axis", np.array([1]), int64),
        make_value_info(11, "input_ids", int64),
        make_value_info(11, "attention_mask", int64),
        make_value_info(12, "states", float32),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
