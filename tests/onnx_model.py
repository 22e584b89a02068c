"""A minimal synthetic ONNX sentence model for tests. Each token's hidden state is its row of an identity matrix."""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from shelfrank.encoders.pretrained import MODEL_FILE, TOKENIZER_FILE

TOKENS = ["[UNK]", "[CLS]", "soap", "comb"]
_FLOAT, _INT64 = 1, 7


def write_model(model_dir: Path, width: int = len(TOKENS)) -> None:
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(TOKENS)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        single="[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    # Exported tokenizers usually have truncation and padding enabled.
    tokenizer.enable_truncation(3)
    tokenizer.enable_padding(length=8)
    tokenizer.save(str(model_dir / TOKENIZER_FILE))

    weights = np.eye(len(TOKENS), width, dtype="f4").tobytes()
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "weights"), (1, "input_ids"), (2, "states"), (4, "Gather")
            ),
        ),
        (2, "lookup"),
        (
            5,
            _encode_message(
                (1, len(TOKENS)), (1, width), (2, _FLOAT), (8, "weights"), (9, weights)
            ),
        ),
        (11, _encode_tensor_info("input_ids", _INT64, "batch", "tokens")),
        (11, _encode_tensor_info("attention_mask", _INT64, "batch", "tokens")),
        (12, _encode_tensor_info("states", _FLOAT, "batch", "tokens", width)),
    )
    (model_dir / MODEL_FILE).write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )


def _encode_tensor_info(name: str, element_type: int, *shape: int | str) -> bytes:
    encoded_shape = _encode_message(
        *[
            (1, _encode_message((2 if isinstance(dim, str) else 1, dim)))
            for dim in shape
        ]
    )
    return _encode_message(
        (1, name),
        (
            2,
            _encode_message(
                (1, _encode_message((1, element_type), (2, encoded_shape)))
            ),
        ),
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message. Field numbers follow the ONNX schema."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
