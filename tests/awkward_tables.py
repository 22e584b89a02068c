"""Small synthetic input tables covering the data quality issues and skew that the jobs must handle.

One product, user, text, search and file each account for a third of their table. IDs include very large and
negative values, and every nullable column contains some nulls.
"""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfrank.defaults import DIMENSION
from shelfrank.encoders.tokens import START_TOKEN
from shelfrank.sources.dataset import TABLE_SCHEMAS
from tests.builders import INF, NAN

_WORDS = ["soap", "comb", "mild", "très", "10", "dry", "skin", "hair"]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)

    def sample_skewed(hot_value, typical_value, *edge_cases):
        draw = rng.random()
        return (
            hot_value
            if draw < 1 / 3
            else rng.choice(edge_cases) if edge_cases and draw > 0.85 else typical_value
        )

    def make_valid_vector():
        return [rng.randint(-256, 256) / 512 for _ in range(6)] + [0.0] * (
            DIMENSION - 6
        )

    def make_asin():
        return sample_skewed(
            "HOT", f"P{rng.randrange(60)}", None, "hot", "HOT ", "it's", ""
        )

    def make_text():
        typical_text = " ".join(rng.choices(_WORDS, k=rng.randint(1, 6)))
        return sample_skewed(
            "Mild soap", typical_text, None, "", " ", "👍", "TRÈS_DRY<br>unknown"
        )

    hot_vector = make_valid_vector()

    def make_embedding():
        invalid_vectors = (
            [value, *make_valid_vector()[1:]] for value in (NAN, None, INF, -INF)
        )
        return sample_skewed(
            hot_vector,
            make_valid_vector(),
            None,
            [],
            [1.0],
            [*make_valid_vector(), 0.0],
            [0.0] * DIMENSION,
            *invalid_vectors,
        )

    def make_timestamp():
        return datetime(2023, 1, 1, tzinfo=UTC) + timedelta(
            hours=rng.choice([-2000, -800, -1, 0, 5, 900])
        )

    def make_review():
        return {
            "parent_asin": make_asin(),
            "user_id": sample_skewed("heavy", f"u{rng.randrange(40)}", None, ""),
            "rating": sample_skewed(5.0, rng.randint(2, 10) / 2, None, 0.0, 6.0),
            "text": make_text(),
            "images": sample_skewed(
                [], [{"url": "a/é", "variant": None}], None, [None]
            ),
            "verified_purchase": sample_skewed(False, True, None),
        }

    def make_product(parent_asin):
        rating_stats = (
            sample_skewed(4.5, rng.randint(10, 50) / 10, None),
            sample_skewed(10, rng.randrange(300), None, 0, -3),
        )
        # Seed the other columns from the key and rating stats, because rows that tie on them may rank in any order.
        product_rng = Random(str((parent_asin, rating_stats)))
        return {
            "parent_asin": parent_asin,
            "average_rating": rating_stats[0],
            "rating_number": rating_stats[1],
            "title": product_rng.choice([None, "", *_WORDS]),
            "main_category": product_rng.choice([None, "Hair", "Face", "hair"]),
            "store": product_rng.choice([None, " ", "Shop", "SHOP ", "other"]),
            "price": product_rng.choice([None, 5.0, 10.0, 20.0]),
            "categories": product_rng.choice(
                [None, [], ["All", "All", None, ""], ["All", "Hair, dry"]]
            ),
            "features": product_rng.choice(
                [None, [None], product_rng.sample(_WORDS, 2)]
            ),
            "details": product_rng.choice([None, '{\r\n"a": "b\\n"}']),
            "videos": product_rng.choice(
                [None, [], [None, {"title": '"é"', "url": None}]]
            ),
        }

    def make_raw_lines(records):
        bad_lines = (
            "",
            "[]",
            '{"title": 1}',
            '{"title": "cut',
            "{}",
            '{"extra": {"a": [1, 2.5, null]}}',
        )
        json_lines = [
            json.dumps(record) if rng.random() < 0.9 else rng.choice(bad_lines)
            for record in records
        ]
        return [
            {
                "line_id": 2**40 * (i - 9),
                "source_file": sample_skewed("big", f"file {i % 4}"),
                "line": line,
            }
            for i, line in enumerate(json_lines)
        ]

    ids = [*rng.sample(range(-50_000, 700_000), 300), 2**45]
    reviews = [
        {
            "review_id": id_,
            "posted_at": sample_skewed(make_timestamp(), make_timestamp(), None),
            **make_review(),
        }
        for id_ in ids
    ]
    reviews[0]["rating"] = NAN
    catalog = [make_product(make_asin()) for _ in range(120)] + [
        make_product(f"new{i % 8}") for i in range(12)
    ]
    catalog += [
        make_product("HOT")
        | {"average_rating": NAN, "rating_number": 999, "price": NAN}
    ]
    catalog += [make_product("P1") | {"average_rating": INF, "rating_number": 998}]
    requests = [
        {
            "request_id": id_,
            "user_id": make_review()["user_id"],
            "text": make_text(),
            "asked_at": make_timestamp(),
        }
        for id_ in ids[:30]
    ]
    filters = [
        (None, None),
        ("Hair", None),
        (None, 10.0),
        ("Face", 5.0),
        ("Garden", None),
        (None, NAN),
    ]
    return {
        "reviews": reviews[:280] + reviews[-1:],
        "review_vectors": [
            {
                **row,
                "parent_asin": sample_skewed(
                    row["parent_asin"], row["parent_asin"], make_asin()
                ),
                "embedding": make_embedding(),
            }
            for row in reviews[3:]
        ],
        "products": catalog,
        "review_lines": make_raw_lines(
            make_review()
            | {
                "timestamp": sample_skewed(
                    None, int(make_timestamp().timestamp()) * 1000
                )
            }
            for _ in range(200)
        ),
        "product_lines": make_raw_lines(make_product(make_asin()) for _ in range(60)),
        "search_requests": requests + requests[:3] * 5,
        "search_queries": [
            {
                "query_id": -i,
                "text": make_text(),
                "main_category": category,
                "max_price": price,
            }
            for i, (category, price) in enumerate(filters * 2)
        ],
        "query_vectors": [
            {"query_id": 2**60 + i, "embedding": make_embedding()} for i in range(12)
        ],
        "encoder_tokens": [
            {"token": token, "embedding": make_valid_vector()}
            for token in (START_TOKEN, *_WORDS)
        ],
        "judged_queries": [{"query_id": i, "text": make_text()} for i in range(12)],
        "judgments": [
            {
                "judgment_id": i,
                "query_id": sample_skewed(2, rng.randrange(2, 14), None),
                "parent_asin": make_asin(),
                "grade": rng.choice([0, 0, 1, 2, 3, -1, None]),
            }
            for i in range(400)
        ],
    }
