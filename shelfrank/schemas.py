"""Schemas for raw records and stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def struct_of(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas into a new schema."""
    return StructType([field for schema in schemas for field in schema])


VECTOR = ArrayType(FloatType())
_STRINGS = ArrayType(StringType())
_IMAGES = ArrayType(struct_of(url=StringType(), variant=StringType()))
_VIDEOS = ArrayType(struct_of(title=StringType(), url=StringType()))

# Raw JSON lines from a delivery's files, ordered by a unique line_id.
LINES = struct_of(line_id=LongType(), source_file=StringType(), line=StringType())

REJECTED_LINES = concat_schemas(LINES, struct_of(reason=StringType()))

# A parsed record from a review delivery; timestamp is in epoch milliseconds.
REVIEW_RECORD = struct_of(
    rating=DoubleType(),
    title=StringType(),
    text=StringType(),
    images=_IMAGES,
    asin=StringType(),
    parent_asin=StringType(),
    user_id=StringType(),
    timestamp=LongType(),
    helpful_vote=LongType(),
    verified_purchase=BooleanType(),
)

# Stored review fields: REVIEW_RECORD with timestamp renamed to posted_ms.
REVIEW_FIELDS = struct_of(
    **{
        "posted_ms" if field.name == "timestamp" else field.name: field.dataType
        for field in REVIEW_RECORD
    }
)

STAGED_REVIEWS = concat_schemas(
    struct_of(
        row_id=LongType(),
        shard=LongType(),
        line_id=LongType(),
        source_file=StringType(),
    ),
    REVIEW_FIELDS,
)

# Shared by catalog delivery records and the catalog table. parent_asin may be duplicated or null.
PRODUCTS = struct_of(
    average_rating=DoubleType(),
    categories=_STRINGS,
    description=_STRINGS,
    details=StringType(),
    features=_STRINGS,
    images=_IMAGES,
    main_category=StringType(),
    parent_asin=StringType(),
    price=DoubleType(),
    rating_number=LongType(),
    store=StringType(),
    title=StringType(),
    videos=_VIDEOS,
)

REVIEWS = struct_of(
    review_id=LongType(),
    parent_asin=StringType(),
    asin=StringType(),
    user_id=StringType(),
    rating=DoubleType(),
    title=StringType(),
    text=StringType(),
    images=_IMAGES,
    posted_at=TimestampType(),
    helpful_vote=LongType(),
    verified_purchase=BooleanType(),
)

REVIEW_VECTORS = struct_of(
    review_id=LongType(), parent_asin=StringType(), embedding=VECTOR
)

SEARCH_REQUESTS = struct_of(
    request_id=LongType(),
    user_id=StringType(),
    text=StringType(),
    asked_at=TimestampType(),
)

SEARCH_QUERIES = struct_of(
    query_id=LongType(),
    text=StringType(),
    main_category=StringType(),
    max_price=DoubleType(),
)

QUERY_VECTORS = struct_of(query_id=LongType(), embedding=VECTOR)

ENCODER_TOKENS = struct_of(token=StringType(), embedding=VECTOR)

JUDGED_QUERIES = struct_of(query_id=LongType(), text=StringType())

JUDGMENTS = struct_of(
    judgment_id=LongType(),
    query_id=LongType(),
    parent_asin=StringType(),
    grade=LongType(),
)
