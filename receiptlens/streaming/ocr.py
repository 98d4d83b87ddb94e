"""Run OCR on a stream of images."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from receiptlens.operators.pictures import OcrEngine, ocr_images
from receiptlens.sources.ocr_json import LINE_PARTITIONS, reading_lines
from receiptlens.streaming.running import start


def ocr_stream(
    images: DataFrame,
    ocr_folder: str,
    engine: OcrEngine,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each image's OCR record or failure to ``ocr_folder``.

    The checkpoint tracks processed files and the file sink tracks committed output, so a restart
    processes only new images and each result is stored exactly once. Only invalid files are
    recorded as failures. A persistent OCR engine error stops the stream before the batch is
    committed, so those images are reprocessed on restart.
    """
    lines = reading_lines(ocr_images(images, engine))
    writer = (
        lines.writeStream.format("text")
        .partitionBy(*LINE_PARTITIONS)
        .option("path", ocr_folder)
    )
    return start(writer, checkpoint, every)
