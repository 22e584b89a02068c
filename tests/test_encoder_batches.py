"""Tests for encoding with large Arrow record batches."""

import numpy as np

from shelfrank.encoders.base import ModelEncoder
from shelfrank.session import session_settings
from tests.builders import unit
from tests.helpers import assert_rows


def test_large_arrow_batch_is_encoded_in_chunks(spark):
    def model(texts):
        if len(texts) > 1024:
            raise MemoryError(f"{len(texts)} texts at once")
        return np.array([[float(text), 1000.0] for text in texts])

    df = spark.range(0, 2500, 1, 1).selectExpr(
        "id", "if(id % 9 = 0, null, string(id)) as text"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"}
    ):
        encoded_df = ModelEncoder(lambda: model, dimension=2).encode(df)
        assert_rows(
            encoded_df,
            [
                (row_id, unit(row_id, 1000) if row_id % 9 else None)
                for row_id in range(2500)
            ],
        )
