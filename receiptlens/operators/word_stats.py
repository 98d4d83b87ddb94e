"""Statistics for labeled words. Duplicate rows count as one word throughout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    transform,
    try_divide,
    when,
)

from receiptlens.functions.boxes import GRID
from receiptlens.functions.labels import TOTAL
from receiptlens.operators.examples import (
    distinct_words,
    collect_receipt_words,
    scale_boxes,
)
from receiptlens.schemas import RECEIPT_KEY_COLUMNS, WORD_KEY_COLUMNS
from receiptlens.scratch import checkpoint_dataframe


def with_share(counts: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add ``share_col``: each group's ``count_col`` divided by the sum across all groups.

    Checkpoints the counts and sums them separately, as an unpartitioned window runs in one task.
    """
    counts = checkpoint_dataframe(counts)
    return counts.withColumn(
        share_col, try_divide(count_col, counts.agg(F.sum(count_col)).scalar())
    )


def label_counts(labeled: DataFrame) -> DataFrame:
    """Count the rows per label."""
    return labeled.groupBy("label").agg(count("*").alias("n"))


def label_balance(labeled: DataFrame) -> DataFrame:
    """Return each label's row count, distinct word and receipt counts, and share of all words."""
    counts = (
        labeled.groupBy("label", *WORD_KEY_COLUMNS)
        .agg(count("*").alias("n_rows"))
        .groupBy("label")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_words"),
            count_distinct(*RECEIPT_KEY_COLUMNS).alias("receipts"),
        )
    )
    return with_share(counts, "n_words", "word_share")


def confidence_histogram(labeled: DataFrame, bins: int = 10) -> DataFrame:
    """Count words per label in equal-width confidence bins. Null confidences go in bin -1."""
    conf = col("conf")
    clamped_bin = greatest(lit(0), least(lit(bins - 1), floor(conf * bins)))
    conf_bin = when(conf.isNull(), -1).otherwise(clamped_bin).cast("int").alias("bin")
    counts = (
        distinct_words(labeled, "label", conf_bin)
        .groupBy("label", "bin")
        .agg(count("*").alias("words"))
    )
    words_per_label = F.sum("words").over(Window.partitionBy("label"))
    return counts.withColumn("label_share", col("words") / words_per_label)


def word_label_stats(labeled: DataFrame) -> DataFrame:
    """Return occurrence, receipt and TOTAL counts and the mean confidence for each distinct text.

    Map-side partial aggregation reduces a very common word to a few sums before the shuffle.
    """
    return (
        distinct_words(
            labeled, "text", "conf", (col("label") == TOTAL).alias("is_total")
        )
        .groupBy("text")
        .agg(
            count("*").alias("words"),
            count_distinct(*RECEIPT_KEY_COLUMNS).alias("receipts"),
            count_if("is_total").alias("total_words"),
            avg("conf").alias("mean_conf"),
        )
    )


def total_position_grid(
    labeled: DataFrame, page_sizes: DataFrame, grid_size: int = 10
) -> DataFrame:
    """Count all words and TOTAL words by the page grid cell that contains their box centre."""
    box = col("grid")
    words_with_boxes = scale_boxes(labeled, page_sizes, "label").where(box.isNotNull())
    cell_x, cell_y = (
        least(
            lit(grid_size - 1),
            floor((box[axis] + box[axis + 2]) * grid_size / (2 * GRID)),
        )
        for axis in (0, 1)
    )
    counts = words_with_boxes.groupBy(
        cell_x.cast("int").alias("cell_x"), cell_y.cast("int").alias("cell_y")
    ).agg(
        count("*").alias("words"), count_if(col("label") == TOTAL).alias("total_words")
    )
    return counts.withColumn("total_share", col("total_words") / col("words"))


def find_ambiguous_total_labels(labeled: DataFrame) -> DataFrame:
    """Return the TOTAL words of receipts that have more than one, each with its preceding word."""
    words_with_prev = transform(
        "words",
        lambda word, index: word.withField(
            "prev_text", get("words", index - 1)["text"]
        ),
    )
    totals = F.filter(words_with_prev, lambda word: word["label"] == TOTAL)
    n_total = array_size(F.filter("words.label", lambda label: label == TOTAL))
    return (
        collect_receipt_words(labeled, "text", "label")
        .withColumn("n_total", n_total)
        .where(col("n_total") >= 2)
        .select(
            *RECEIPT_KEY_COLUMNS, "n_total", posexplode(totals).alias("place", "word")
        )
        .select(
            *RECEIPT_KEY_COLUMNS,
            "word.pos",
            "word.text",
            "word.prev_text",
            (col("place") + 1).alias("nth"),
            "n_total",
        )
    )
