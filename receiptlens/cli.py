"""Run the receipt jobs from the command line. Tables are Parquet files or folders."""

import argparse
import inspect
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.resource import (
    ResourceProfile,
    ResourceProfileBuilder,
    TaskResourceRequests,
)
from pyspark.sql import DataFrame, SparkSession

from receiptlens import schemas
from receiptlens.imaging.png import decode_png
from receiptlens.operators.pictures import (
    OcrSetup,
    attach_annotations,
    decode_images,
    build_glyph_engine,
    read_image_sizes,
    reread_missed_totals,
)
from receiptlens.operators.scoring import Tagger, build_linear_tagger
from receiptlens.operators.transformer import CPU, Device, LayoutModel, Schedule
from receiptlens.operators.trees import TreeSettings
from receiptlens.plans import (
    analysis,
    extraction,
    ingest,
    labeling,
    ocr,
    photos,
    selection,
    training,
    transformer,
    trees,
)
from receiptlens.queries import get_query_catalog
from receiptlens.scratch import create_small_dataframe
from receiptlens.session import build_session
from receiptlens.sources.commits import get_current_splits
from receiptlens.sources.images import (
    scan_validated_parquet,
    scan_images,
    scan_receipt_images,
    repartition_to_cores,
)
from receiptlens.sources.models import load_tagger, load_transformer, save_transformer
from receiptlens.sources.ocr_json import OcrFolder, write_ocr_json
from receiptlens.sources.stores import (
    open_labeled_store,
    scan_labeled_parquet,
    scan_ocr_store,
)
from receiptlens.streaming.daily_capture import start_daily_capture_streams
from receiptlens.streaming.inbox import read_inbox
from receiptlens.streaming.labeling import labeling_stream
from receiptlens.streaming.ocr import ocr_stream
from receiptlens.streaming.ocr_delay import DEADLINE, delay_stream
from receiptlens.streaming.picture_totals import read_image_totals, run_image_pipeline
from receiptlens.streaming.predictions import prediction_stream
from receiptlens.streaming.running import await_queries

Job = Callable[[SparkSession, Namespace], DataFrame | None]

# Argument definitions for all subcommands. Names without leading dashes are positional.
ARGUMENTS = {
    "source": {"help": "table of pictures to land"},
    "target": {"help": "folder to write"},
    "pictures": {"help": "table of pictures"},
    "picture_folder": {"help": "folder of SPLIT/IDX.SUFFIX files"},
    "ocr_folder": {"help": "folder of raw OCR output"},
    "store": {"help": "OCR store"},
    "labeled": {"help": "folder of labeled words"},
    "quarantine": {"help": "folder for rows that are set aside"},
    "sizes": {"help": "table of page sizes"},
    "model": {"help": "model folder"},
    "tree_model": {"help": "model folder for the boosted trees"},
    "start_model": {"help": "model folder of the transformer to start from"},
    "graphs": {"help": "table of the ONNX graphs forward and gradient"},
    "tensors": {"help": "table of tensor, shape and columns of weights"},
    "column": {"help": "the column of weights to take"},
    "vocabulary": {"help": "table of piece and piece_id"},
    "folder": {"help": "folder of shards, an export or a store"},
    "inbox": {"help": "growing folder of Parquet files"},
    "writes_inbox": {"help": "growing folder of OCR writes"},
    "checkpoint": {"help": "folder in which the stream remembers its progress"},
    "name": {"help": "name of a ready-made query"},
    "data_dir": {"help": "folder with the tables, each as NAME.parquet"},
    "--splits": {"nargs": "+", "help": "work on these splits only"},
    "--ids": {
        "nargs": "+",
        "type": int,
        "help": "work on the receipts with these idx only",
    },
    "--pattern": {
        "default": "*.png",
        "help": "names of the picture files, e.g. '*.{png,jpg}'",
    },
    "--annotations": {"help": "table of split, idx and ground_truth"},
    "--font": {"help": "table of glyph shapes for the built-in recogniser"},
    "--engine": {
        "metavar": "MODULE:FUNCTION",
        "help": "function that returns a recogniser",
    },
    "--decoder": {
        "metavar": "MODULE:FUNCTION",
        "type": pkgutil.resolve_name,
        "default": decode_png,
        "help": "function from a file's bytes to RGB pixels; the default reads PNG",
    },
    "--gpus": {
        "type": float,
        "help": "GPUs, or the share of one, that each OCR task needs",
    },
    "--retry-unreadable": {
        "action": "store_true",
        "help": "open unchanged bad files again",
    },
    "--provider": {"default": CPU.provider, "help": "ONNX Runtime execution provider"},
    "--model-gpus": {
        "type": float,
        "help": "GPUs that each task of the transformer needs",
    },
    "--windows-at-once": {"type": int, "default": CPU.windows_at_once},
    "--batch-windows": {"type": int, "default": Schedule.batch_windows},
    "--learning-rate": {"type": float, "default": Schedule.learning_rate},
    "--trees": {"type": int, "default": TreeSettings.trees},
    "--depth": {"type": int, "default": TreeSettings.depth},
    "--scale": {
        "type": float,
        "default": 2,
        "help": "how much to enlarge the pictures",
    },
    "--linear": {
        "action": "store_true",
        "help": "the model is a table of feature weights",
    },
    "--total-weight": {
        "type": float,
        "default": training.DEFAULT_TRAINING_SETTINGS.total_weight,
    },
    "--epochs": {"type": int, "default": training.DEFAULT_TRAINING_SETTINGS.epochs},
    "--held-out-fraction": {
        "type": float,
        "default": training.DEFAULT_TRAINING_SETTINGS.held_out_fraction,
    },
    "--seed": {"type": int, "default": training.DEFAULT_TRAINING_SETTINGS.seed},
    "--width": {
        "type": int,
        "default": training.DEFAULT_TRAINING_SETTINGS.width,
        "help": "number of hashed terms",
    },
    "--deadline-seconds": {"type": float, "default": DEADLINE.total_seconds()},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, e.g. '1 minute'; else catch up once",
    },
}
_RECOGNISER_ARGS = ("--font", "--engine", "--gpus")
_ENGINE_ARGS = (*_RECOGNISER_ARGS, "--decoder")
_DEVICE_ARGS = ("--provider", "--model-gpus", "--windows-at-once")
_FINETUNE_ARGS = (
    "--total-weight",
    "--epochs",
    "--seed",
    "--batch-windows",
    "--learning-rate",
)
_BOOSTING_ARGS = ("--total-weight", "--seed", "--trees", "--depth")
_RERUN_ARGS = ("--splits", "--retry-unreadable")
_TRAINING_ARGS = (
    "--total-weight",
    "--epochs",
    "--held-out-fraction",
    "--seed",
    "--width",
)

_COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = job, arguments
        return job

    return register


@_register_command("ingest", "source", "target", "--splits")
def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest images as Parquet shards per split."""
    return ingest.ingest_dataset(spark, args.source, args.target, args.splits)


@_register_command("load-files", "picture_folder", "--pattern", "--annotations")
def _load_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of image files into a table."""
    images = scan_receipt_images(spark, args.picture_folder, args.pattern)
    if args.annotations is None:
        return images
    annotations = scan_validated_parquet(
        spark, args.annotations, schemas.ANNOTATIONS_SCHEMA
    )
    return attach_annotations(images, annotations)


@_register_command("sizes", "pictures", "--decoder")
def _page_sizes(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the dimensions of every image, for use in training."""
    if args.decoder is decode_png:
        return read_image_sizes(_read_images(spark, args))
    decoded = decode_images(_read_images(spark, args), decoder=args.decoder)
    return decoded.where("readable").select(*schemas.PAGE_SIZES_SCHEMA.names)


@_register_command("ocr", "pictures", "ocr_folder", *_RERUN_ARGS, *_ENGINE_ARGS)
def _ocr(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run OCR on images that have no OCR record yet."""
    images = _read_images(spark, args)
    ocr_setup = _build_ocr_setup(spark, args)
    return ocr.resume_ocr(
        images, args.ocr_folder, ocr_setup, args.splits, args.retry_unreadable
    )


@_register_command(
    "ocr-photos",
    "picture_folder",
    "ocr_folder",
    "--annotations",
    *_RERUN_ARGS,
    *_RECOGNISER_ARGS,
)
def _ocr_photos(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run OCR on JPEG and PNG photos that have no OCR record yet, and list the failures."""
    if args.annotations is None:
        annotations = create_small_dataframe(
            spark, [], schemas.ANNOTATIONS_SCHEMA.toDDL()
        )
    else:
        annotations = scan_validated_parquet(
            spark, args.annotations, schemas.ANNOTATIONS_SCHEMA
        )
    inputs = args.picture_folder, annotations, _build_ocr_setup(spark, args)
    photos.run_photo_ocr(*inputs, args.ocr_folder, args.splits, args.retry_unreadable)
    return ocr.failed_pictures(OcrFolder(spark, args.ocr_folder, args.splits))


@_register_command("reread", "pictures", "--scale", *_ENGINE_ARGS)
def _reread(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upscale the images whose total was missed and rerun OCR on them."""
    return reread_missed_totals(
        _read_images(spark, args), _build_ocr_setup(spark, args), args.scale
    )


@_register_command("label", "ocr_folder", "labeled", "quarantine", "--splits")
def _label(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label raw OCR output, overwriting the whole labeled folder even if --splits is a subset."""
    paths = args.ocr_folder, args.labeled, args.quarantine
    return labeling.build_labeled_words(spark, *paths, args.splits)


@_register_command("refresh", "ocr_folder", "labeled", "quarantine")
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Relabel only the receipts with new or updated OCR records."""
    return labeling.refresh_labeled_words(
        spark, args.ocr_folder, args.labeled, args.quarantine
    )


@_register_command("merge", "ocr_folder", "store", "quarantine")
def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge raw OCR output into the OCR store."""
    return labeling.merge_ocr_records(
        spark, args.ocr_folder, args.store, args.quarantine
    )


@_register_command("export", "store", "target")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the OCR store as JSON."""
    write_ocr_json(scan_ocr_store(spark, args.store), args.target)


@_register_command("locate", "folder")
def _locate(spark: SparkSession, args: Namespace) -> None:
    """Print a dataset's current data folders, for external tools to read."""
    split_paths = get_current_splits(spark, args.folder).values()
    print(
        *split_paths or open_labeled_store(spark, args.folder).live_folders(), sep="\n"
    )


@_register_command("capture-rate", "store")
def _capture_rate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the fraction of annotated totals captured by OCR."""
    return analysis.report_capture_rate(spark, args.store)


@_register_command("report", "store")
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the size and quality of the OCR store."""
    return analysis.report_corpus(spark, args.store)


@_register_command("check", "labeled", "sizes")
def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the receipts that would break training."""
    return analysis.check_examples(
        scan_labeled_parquet(spark, args.labeled), _read_page_sizes(spark, args)
    )


@_register_command("train", "labeled", "sizes", "model", *_TRAINING_ARGS)
def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save the total tagger."""
    page_sizes = _read_page_sizes(spark, args)
    settings = _settings(args)
    return training.train_total_tagger(
        spark, args.labeled, page_sizes, args.model, settings
    )


@_register_command("evaluate", "labeled", "sizes", "model")
def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the saved tagger on held-out receipts."""
    return training.evaluate_total_tagger(
        spark, args.labeled, _read_page_sizes(spark, args), args.model
    )


@_register_command(
    "train-trees", "labeled", "sizes", "model", "tree_model", *_BOOSTING_ARGS
)
def _train_trees(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save boosted trees, and compare their metrics with the saved tagger's."""
    settings = TreeSettings(args.total_weight, args.seed, args.trees, args.depth)
    inputs = args.labeled, _read_page_sizes(spark, args), args.model, args.tree_model
    return trees.compute_model_metrics(
        trees.compare_tree_tagger(spark, *inputs, settings)
    )


@_register_command(
    "import-transformer", "graphs", "tensors", "column", "vocabulary", "model"
)
def _import_transformer(spark: SparkSession, args: Namespace) -> None:
    """Build and save a layout transformer from its graph, tensor and vocabulary tables."""
    graphs = scan_validated_parquet(spark, args.graphs, schemas.LAYOUT_GRAPHS_SCHEMA)
    vocab = scan_validated_parquet(spark, args.vocabulary, schemas.SUBWORD_VOCAB_SCHEMA)
    model = LayoutModel.from_tables(
        graphs, spark.read.parquet(args.tensors), args.column, vocab
    )
    save_transformer(
        model,
        create_small_dataframe(spark, [], schemas.RECEIPT_KEY_SCHEMA.toDDL()),
        args.model,
    )


@_register_command(
    "finetune",
    "pictures",
    "start_model",
    "model",
    *_ENGINE_ARGS,
    *_FINETUNE_ARGS,
    *_DEVICE_ARGS,
)
def _finetune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fine-tune a layout transformer on annotated images and save it."""
    schedule = Schedule(
        args.total_weight,
        args.epochs,
        args.seed,
        args.batch_windows,
        learning_rate=args.learning_rate,
    )
    inputs = (
        _read_images(spark, args),
        _build_ocr_setup(spark, args),
        load_transformer(spark, args.start_model),
    )
    return transformer.finetune_transformer(
        *inputs, args.model, schedule, _build_device(args)
    )


@_register_command(
    "evaluate-transformer", "pictures", "model", *_ENGINE_ARGS, *_DEVICE_ARGS
)
def _evaluate_transformer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the saved transformer on held-out receipts."""
    images = _read_images(spark, args)
    ocr_setup = _build_ocr_setup(spark, args)
    return transformer.evaluate_transformer(
        images, ocr_setup, args.model, _build_device(args)
    )


@_register_command(
    "tag", "pictures", "model", "--splits", "--ids", *_ENGINE_ARGS, *_DEVICE_ARGS
)
def _tag(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tag every word in the selected images with the saved transformer."""
    images = ocr.choose_pictures(_read_images(spark, args), args.splits, args.ids)
    ocr_setup = _build_ocr_setup(spark, args)
    model = load_transformer(spark, args.model)
    return transformer.tag_with_transformer(
        images, ocr_setup, model, _build_device(args)
    )


@_register_command("tune", "labeled", "sizes")
def _tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune the TOTAL class weight."""
    labeled = scan_labeled_parquet(spark, args.labeled)
    return selection.tune_class_weight(labeled, _read_page_sizes(spark, args))


@_register_command("cross-validate", "labeled", "sizes", *_TRAINING_ARGS)
def _cross_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cross-validate the tagger on all trainable receipts."""
    labeled = scan_labeled_parquet(spark, args.labeled)
    return selection.cross_validate_tagger(
        labeled, _read_page_sizes(spark, args), settings=_settings(args)
    )


@_register_command("extract", "pictures", "model", "--splits", "--ids", *_ENGINE_ARGS)
def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the total from each selected image with the saved tagger."""
    images = ocr.choose_pictures(_read_images(spark, args), args.splits, args.ids)
    return extraction.extract_totals(images, _build_ocr_setup(spark, args), args.model)


@_register_command("end-to-end", "pictures", "target", *_ENGINE_ARGS, *_TRAINING_ARGS)
def _end_to_end(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run OCR, labeling, training and evaluation in order."""
    images = _read_images(spark, args)
    ocr_setup = _build_ocr_setup(spark, args)
    return extraction.run_end_to_end_pipeline(
        images, ocr_setup, args.target, _settings(args)
    )


@_register_command(
    "stream-ocr", "inbox", "ocr_folder", "checkpoint", "--every", *_ENGINE_ARGS
)
def _stream_ocr(spark: SparkSession, args: Namespace) -> None:
    """Run OCR on images as they arrive."""
    images = read_inbox(spark, args.inbox, schemas.RECEIPT_IMAGES_SCHEMA)
    ocr_setup = _build_ocr_setup(spark, args)
    await_queries(
        ocr_stream(images, args.ocr_folder, ocr_setup, args.checkpoint, args.every)
    )


@_register_command(
    "watch",
    "picture_folder",
    "model",
    "target",
    "--pattern",
    "--linear",
    "--every",
    *_ENGINE_ARGS,
)
def _watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run OCR and extract totals from image files as they arrive."""
    inputs = (
        args.picture_folder,
        _build_ocr_setup(spark, args),
        _load_tagger(spark, args),
    )
    run_image_pipeline(spark, *inputs, args.target, args.every, args.pattern)
    return read_image_totals(spark, f"{args.target}/totals")


@_register_command(
    "stream-labels", "writes_inbox", "labeled", "quarantine", "checkpoint", "--every"
)
def _stream_labels(spark: SparkSession, args: Namespace) -> None:
    """Update the labeled words as OCR writes arrive."""
    writes = read_inbox(spark, args.writes_inbox, schemas.OCR_WRITES_SCHEMA)
    await_queries(
        labeling_stream(
            writes, args.labeled, args.quarantine, args.checkpoint, args.every
        )
    )


@_register_command(
    "stream-daily", "inbox", "target", "quarantine", "checkpoint", "--every"
)
def _stream_daily(spark: SparkSession, args: Namespace) -> None:
    """Aggregate capture metrics by scan date as OCR records arrive."""
    records = read_inbox(spark, args.inbox, schemas.OCR_STORE_SCHEMA)
    paths = args.target, args.quarantine, args.checkpoint
    await_queries(*start_daily_capture_streams(records, *paths, args.every))


@_register_command(
    "stream-totals",
    "inbox",
    "sizes",
    "model",
    "target",
    "checkpoint",
    "--linear",
    "--every",
)
def _stream_totals(spark: SparkSession, args: Namespace) -> None:
    """Extract each receipt's total as its OCR record arrives."""
    tagger = _load_tagger(spark, args)
    records = read_inbox(spark, args.inbox, schemas.OCR_STORE_SCHEMA)
    page_sizes = _read_page_sizes(spark, args)
    await_queries(
        prediction_stream(
            records, page_sizes, tagger, args.target, args.checkpoint, args.every
        )
    )


@_register_command(
    "stream-delay",
    "inbox",
    "writes_inbox",
    "target",
    "checkpoint",
    "--deadline-seconds",
    "--every",
)
def _stream_delay(spark: SparkSession, args: Namespace) -> None:
    """Flag incoming images that miss the OCR deadline."""
    images = read_inbox(spark, args.inbox, schemas.RECEIPT_IMAGES_SCHEMA)
    writes = read_inbox(spark, args.writes_inbox, schemas.OCR_WRITES_SCHEMA)
    deadline = timedelta(seconds=args.deadline_seconds)
    await_queries(
        delay_stream(images, writes, args.target, args.checkpoint, args.every, deadline)
    )


@_register_command("query", "name", "data_dir")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a data folder."""
    queries = get_query_catalog()
    if args.name not in queries:
        raise SystemExit(
            f"unknown query {args.name}; choose from {', '.join(sorted(queries))}"
        )
    return queries[args.name](spark, args.data_dir)


def _read_images(spark: SparkSession, args: Namespace) -> DataFrame:
    return repartition_to_cores(scan_images(spark, args.pictures))


def _load_tagger(spark: SparkSession, args: Namespace) -> Tagger:
    if args.linear:
        return build_linear_tagger(
            scan_validated_parquet(spark, args.model, schemas.TAGGER_WEIGHTS_SCHEMA)
        )
    return load_tagger(spark, args.model)


def _read_page_sizes(spark: SparkSession, args: Namespace) -> DataFrame:
    return scan_validated_parquet(spark, args.sizes, schemas.PAGE_SIZES_SCHEMA)


def _build_ocr_setup(spark: SparkSession, args: Namespace) -> OcrSetup:
    if bool(args.font) == bool(args.engine):
        raise SystemExit("name the recogniser with either --font or --engine")
    if args.engine:
        engine = pkgutil.resolve_name(args.engine)
    else:
        engine = build_glyph_engine(
            scan_validated_parquet(spark, args.font, schemas.GLYPH_SHAPES_SCHEMA)
        )
    return OcrSetup(
        engine, getattr(args, "decoder", decode_png), _build_resource_profile(args.gpus)
    )


def _build_device(args: Namespace) -> Device:
    return Device(
        args.provider, _build_resource_profile(args.model_gpus), args.windows_at_once
    )


def _build_resource_profile(gpus: float | None) -> ResourceProfile | None:
    if not gpus:
        return None
    return (
        ResourceProfileBuilder()
        .require(TaskResourceRequests().resource("gpu", gpus))
        .build
    )


def _settings(args: Namespace) -> training.TrainingSettings:
    return training.TrainingSettings(
        args.total_weight, args.epochs, args.held_out_fraction, args.seed, args.width
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="receiptlens", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--save", metavar="PATH", help="write the result to a new folder"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then save its result or show the first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("receiptlens").setLevel(logging.INFO)
    result = args.job(build_session(), args)
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)
