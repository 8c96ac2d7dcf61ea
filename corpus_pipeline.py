"""From raw documents to packed training sequences: language ID, line dedup, near-dedup, decontamination, packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
directory containing the ``documents`` and ``benchmark`` tables. Every stage except the last preserves the columns of
``docs``, including any extra ones. All stages accept an empty DataFrame.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetframe.llm.decontamination import drop_contaminated
from fleetframe.llm.language_id import drop_unidentified, train_language_model
from fleetframe.llm.line_dedup import drop_repeated_lines
from fleetframe.llm.near_duplicates import drop_near_duplicates
from fleetframe.llm.queries import pieces_with_checksums, read_table
from fleetframe.session import get_session, get_unset_defaults, session_settings
from fleetframe.sources.files import Location
from fleetframe.sources.scratch import materialise

# Spark's default batch sizes assume small rows. With full documents, batches use hundreds of megabytes per executor,
# much of it off-heap. These settings do not affect results.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

_INPUT_MARKER_FILE = "_input.txt"

logger = logging.getLogger(__name__)


def _apply_batch_defaults(spark: SparkSession) -> None:
    """Set any batch sizes the session has not configured. They are not restored, as stages are evaluated lazily."""
    for name, value in get_unset_defaults(spark, BATCH_SETTINGS).items():
        spark.conf.set(name, value)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled rows, then drop texts that it rejects or that contain no letters.

    A null ``lang`` only excludes a row from training. If no rows are labelled, all texts containing a letter are kept.
    """
    _apply_batch_defaults(spark)
    return drop_unidentified(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep lines shared by three or more documents only in the one with the largest id. Emptied rows are retained."""
    _apply_batch_defaults(spark)
    return drop_repeated_lines(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Null and empty texts count as duplicates."""
    _apply_batch_defaults(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Texts with no words are kept."""
    _apply_batch_defaults(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into sequences of 1024 tokens, and return the pieces with their ids.

    A null or empty text yields a single end token. ``assemble_sequences`` merges the pieces into one row per sequence.
    """
    _apply_batch_defaults(spark)
    return pieces_with_checksums(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def _check_input_marker(output: Location, sf_dir: str) -> None:
    """Record the input paths and sizes in a marker file, or raise if an existing marker does not match."""
    tables = (
        Location(output.spark, sf_dir) / f"{name}.parquet"
        for name in ("documents", "benchmark")
    )
    fingerprint = "".join(f"{table.path}: {table.size()} bytes\n" for table in tables)
    if not (output / _INPUT_MARKER_FILE).exists():
        output.publish_text(_INPUT_MARKER_FILE, fingerprint)
    elif (output / _INPUT_MARKER_FILE).read_text() != fingerprint:
        raise ValueError(
            f"{output.path} holds the stages of another input; use a new folder"
        )


def _load_or_compute_stage(
    output: Location, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a stage's output, computing it first if missing. The directory is published only once fully written."""
    if not (output / name).exists():
        staging_dir = output.hidden_child()
        compute().write.parquet(staging_dir.path)
        staging_dir.publish_as(output / name)
    df = output.spark.read.parquet((output / name).path)
    logger.info("%s has %d rows", name, df.count())
    return df


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet.

    Results go to shared scratch space by default. With ``output_dir`` they go to ``<output_dir>/<stage>``, and an
    interrupted run resumes after its last completed stage. Resuming fails if an input table's path or size has changed.
    """
    df = read_table(spark, sf_dir, "documents")
    output = output_dir and Location(spark, output_dir)
    if output:
        _check_input_marker(output, sf_dir)
    with session_settings(spark, get_unset_defaults(spark, BATCH_SETTINGS)):
        for name, stage in STAGES:
            compute = partial(stage, spark, df, sf_dir)
            df = (
                _load_or_compute_stage(output, name, compute)
                if output
                else materialise(compute(), name)
            )
    return df


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="the folder for the stages' results; give it again to resume"
    )
    arguments = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(message)s")
    run(get_session(), arguments.data_dir, arguments.output_dir)


if __name__ == "__main__":
    main()
