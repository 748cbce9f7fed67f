"""Completion markers that let a restarted job skip steps whose outputs are complete and up to date."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from riskprint.sources import files

log = logging.getLogger(__name__)

COMPLETION_MARKER_FILE = "_completed.json"


class StepResult(NamedTuple):
    """A step's report and whether it was reused from a previous run."""

    report: dict[str, Any]
    reused: bool


def compute_fingerprint(
    spark: SparkSession, input_paths: Sequence[str], *settings: Any
) -> str:
    """Hash the settings and each input file's path, size and modification time, without opening any file."""
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(input_paths))
    )
    file_stats = listing_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return hashlib.sha256(
        json.dumps([list(file_stats), repr(settings)]).encode()
    ).hexdigest()


def run_once(
    spark: SparkSession,
    step_dir: str,
    fingerprint: str,
    output_paths: Sequence[str],
    step_fn: Callable[[], dict[str, Any]],
) -> StepResult:
    """Run ``step_fn`` unless the completion marker in ``step_dir`` matches ``fingerprint`` and the current outputs.

    The marker is invalidated before the step starts and written after it finishes, so an interrupted
    step is always rerun. The step is also rerun if an output's file count or size has changed.
    """
    marker_path = files.join(step_dir, COMPLETION_MARKER_FILE)

    def get_output_stats() -> list[list[int]]:
        return [list(files.get_disk_usage(spark, path)) for path in output_paths]

    marker = files.read_json(spark, marker_path)
    if (
        marker
        and marker["recipe"] == fingerprint
        and marker["outputs"] == get_output_stats()
    ):
        log.info("%s is complete and up to date", step_dir)
        return StepResult(marker["report"], reused=True)
    if marker:
        files.write_json(spark, marker_path, None)
    report = step_fn()
    files.write_json(
        spark,
        marker_path,
        {"recipe": fingerprint, "outputs": get_output_stats(), "report": report},
    )
    return StepResult(report, reused=False)


def read_completion_report(spark: SparkSession, step_dir: str) -> dict[str, Any]:
    """Return the report of the step that wrote ``step_dir``, or raise ``FileNotFoundError`` if it did not finish."""
    marker = files.read_json(spark, files.join(step_dir, COMPLETION_MARKER_FILE))
    if not marker:
        raise FileNotFoundError(f"{step_dir} is missing or half written")
    return marker["report"]
