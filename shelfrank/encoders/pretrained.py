"""Encoder for pretrained ONNX sentence models, such as an export of all-MiniLM-L6-v2.

The model directory must contain ``model.onnx`` and ``tokenizer.json``. Executors need the optional packages
``onnxruntime`` and ``tokenizers``.
"""

import hashlib
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import SparkFiles, TaskContext
from pyspark.sql import SparkSession

from shelfrank.defaults import DIMENSION
from shelfrank.encoders.base import ModelEncoder
from shelfrank.sources import filesystem

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
WINDOW_TOKENS = 256
_WINDOWS_PER_CALL = 32


def pretrained_encoder(
    spark: SparkSession,
    model_dir: str,
    dimension: int = DIMENSION,
    window_tokens: int = WINDOW_TOKENS,
) -> ModelEncoder:
    """Distribute a model directory from shared storage to all executors and return an encoder that uses it."""
    model_dir = filesystem.qualify_path(spark, model_dir)
    spark.sparkContext.addFile(model_dir, recursive=True)
    name = os.path.basename(model_dir)
    digests = [
        _hash_file(os.path.join(SparkFiles.get(name), file))
        for file in (MODEL_FILE, TOKENIZER_FILE)
    ]
    fingerprint = "-".join(["onnx", *digests, str(window_tokens)])
    return ModelEncoder(
        partial(_load_from_spark_files, name, window_tokens), dimension, fingerprint
    )


class OnnxSentenceModel:
    """Sentence model that mean-pools the hidden states of a text's tokens.

    Text longer than the context window is split into consecutive windows rather than truncated, and the mean
    is taken over the tokens of all windows.
    """

    def __init__(
        self, model_dir: str, window_tokens: int = WINDOW_TOKENS, num_threads: int = 1
    ):
        import onnxruntime
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(os.path.join(model_dir, TOKENIZER_FILE))
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.text_tokens = window_tokens - self.tokenizer.num_special_tokens_to_add(
            False
        )
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = num_threads
        self.session = onnxruntime.InferenceSession(
            os.path.join(model_dir, MODEL_FILE), options
        )

    def __call__(self, texts: list[str]) -> np.ndarray:
        windows = sorted(self._windows(texts), key=lambda window: len(window[1]))
        sums = np.zeros((len(texts), self.session.get_outputs()[0].shape[-1]))
        token_counts = np.zeros(len(texts))
        for start in range(0, len(windows), _WINDOWS_PER_CALL):
            text_indices, sequences = map(
                list, zip(*windows[start : start + _WINDOWS_PER_CALL])
            )
            np.add.at(sums, text_indices, self._summed_states(sequences))
            np.add.at(token_counts, text_indices, [len(ids) for ids in sequences])
        return sums / np.maximum(token_counts, 1)[:, None]

    def _windows(self, texts: list[str]) -> Iterator[tuple[int, list[int]]]:
        for text_index, encoding in enumerate(
            self.tokenizer.encode_batch(texts, add_special_tokens=False)
        ):
            encoding.truncate(self.text_tokens)
            first_window = self.tokenizer.post_process(encoding)
            yield from (
                (text_index, window.ids)
                for window in (first_window, *first_window.overflowing)
                if len(window)
            )

    def _summed_states(self, sequences: list[list[int]]) -> np.ndarray:
        """Run inference and sum each window's hidden states. Batch windows of similar length to minimize padding."""
        lengths = np.array([len(ids) for ids in sequences])
        mask = np.arange(lengths.max()) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(sequences)
        available_inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": 0 * ids,
        }
        inputs = {
            input_spec.name: available_inputs[input_spec.name]
            for input_spec in self.session.get_inputs()
        }
        hidden_states = self.session.run(None, inputs)[0]
        return hidden_states.sum(axis=1, where=mask[:, :, None], dtype=np.float64)


def _load_from_spark_files(folder_name: str, window_tokens: int) -> OnnxSentenceModel:
    return OnnxSentenceModel(
        SparkFiles.get(folder_name), window_tokens, TaskContext.get().cpus()
    )


def _hash_file(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()[:32]
