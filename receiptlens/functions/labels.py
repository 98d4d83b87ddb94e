"""Binary word labels and their class ids."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when

OTHER = "OTHER"
TOTAL = "TOTAL"

# Class names in id order, and the ignore index for positions excluded from losses and metrics.
CLASSES = (OTHER, TOTAL)
IGNORED_ID = -100


def tag(is_total: Column) -> Column:
    """Return TOTAL where the condition is true, and OTHER where it is false or null."""
    return when(is_total, TOTAL).otherwise(OTHER)


def label_ids(label: Column) -> Column:
    """Encode OTHER as 0, TOTAL as 1 and any other label as null."""
    return when(label == OTHER, CLASSES.index(OTHER)).when(
        label == TOTAL, CLASSES.index(TOTAL)
    )


def label_names(class_id: Column) -> Column:
    """Decode a class id to its label, or null if unknown. The inverse of :func:`label_ids`."""
    return get(lit(list(CLASSES)), class_id)
