"""Explicit schemas for all datasets the library reads.

Schemas are never inferred: inference needs an extra scan, and one bad file could change a type.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Composite key: idx is only unique within a split.
RECEIPT_KEY_COLUMNS = ("split", "idx")
WORD_KEY_COLUMNS = (*RECEIPT_KEY_COLUMNS, "pos")

# The same key, ordered for joins, windows and grouping. Spark sorts by a prefix of the first column
# and compares whole rows only on a tie, so the high-cardinality column goes first.
RECEIPT_JOIN_KEYS = ["idx", "split"]

# When a receipt has multiple OCR writes, the latest by these columns is the current version.
WRITE_VERSION_COLUMNS = ("written_at", "write_id")


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``fields`` as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


RECEIPT_KEY_SCHEMA = build_schema(split=StringType(), idx=LongType())
WRITE_VERSION_SCHEMA = build_schema(written_at=TimestampType(), write_id=LongType())

BOX_TYPE = ArrayType(ArrayType(DoubleType()))
DETECTIONS_TYPE = ArrayType(
    build_schema(box=BOX_TYPE, text=StringType(), conf=DoubleType())
)

RECEIPT_IMAGES_SCHEMA = build_schema(
    RECEIPT_KEY_SCHEMA,
    content=BinaryType(),
    ground_truth=StringType(),
    uploaded_at=TimestampType(),
)
OCR_WRITES_SCHEMA = build_schema(
    RECEIPT_KEY_SCHEMA, WRITE_VERSION_SCHEMA, body=StringType()
)
ANNOTATIONS_SCHEMA = build_schema(RECEIPT_KEY_SCHEMA, ground_truth=StringType())
OCR_RECORD_SCHEMA = build_schema(ANNOTATIONS_SCHEMA, ocr=DETECTIONS_TYPE)
OCR_STORE_SCHEMA = build_schema(
    OCR_RECORD_SCHEMA, store_id=LongType(), scanned_at=TimestampType()
)
LABELED_WORDS_SCHEMA = build_schema(
    RECEIPT_KEY_SCHEMA,
    pos=IntegerType(),
    text=StringType(),
    conf=DoubleType(),
    box=BOX_TYPE,
    label=StringType(),
)
PAGE_SIZES_SCHEMA = build_schema(
    RECEIPT_KEY_SCHEMA, width=IntegerType(), height=IntegerType()
)
GLYPH_SHAPES_SCHEMA = build_schema(symbol=StringType(), bitmap=StringType())
SUBWORD_VOCAB_SCHEMA = build_schema(piece_id=LongType(), piece=StringType())
TAGGER_WEIGHTS_SCHEMA = build_schema(feature=StringType(), weight=DoubleType())
LAYOUT_GRAPHS_SCHEMA = build_schema(graph=StringType(), content=BinaryType())
LAYOUT_WEIGHTS_SCHEMA = build_schema(
    tensor=StringType(),
    shape=ArrayType(IntegerType()),
    pretrained=ArrayType(FloatType()),
    total_tagger=ArrayType(FloatType()),
)

# Schemas by table name. Each table is stored in the data directory as NAME.parquet.
TABLE_SCHEMAS = {
    "receipt_images": RECEIPT_IMAGES_SCHEMA,
    "ocr_files": OCR_WRITES_SCHEMA,
    "ocr_records": OCR_STORE_SCHEMA,
    "labeled_words": LABELED_WORDS_SCHEMA,
    "page_sizes": PAGE_SIZES_SCHEMA,
    "glyph_shapes": GLYPH_SHAPES_SCHEMA,
    "subword_vocab": SUBWORD_VOCAB_SCHEMA,
    "tagger_weights": TAGGER_WEIGHTS_SCHEMA,
    "layout_graphs": LAYOUT_GRAPHS_SCHEMA,
    "layout_weights": LAYOUT_WEIGHTS_SCHEMA,
}
