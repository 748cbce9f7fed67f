"""Staged publishing that replaces a job's outputs only after all new outputs are complete."""

from __future__ import annotations

import logging
import posixpath
import time
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from riskprint.sources import files

log = logging.getLogger(__name__)

BACKUP_DIR = "_replaced"


@contextmanager
def publishing(spark: SparkSession, *paths: str) -> Iterator[list[str]]:
    """Yield a sibling staging path for each of ``paths``, then move the staged outputs into place.

    If the block or a move fails, the changes are rolled back. On success, the previous outputs are backed
    up in a sibling ``_replaced`` directory. All previous outputs are moved out before any new one is moved
    in, so even a killed job never leaves a mix of old and new outputs.
    """
    suffix = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    targets = [files.qualify_path(spark, path) for path in paths]

    def build_sibling_path(target: str, pattern: str) -> str:
        parent, name = posixpath.split(target)
        return files.join(parent, pattern.format(f"{name}-{suffix}"))

    staging_paths = [build_sibling_path(target, "_staged-{}") for target in targets]
    with ExitStack() as rollback:
        for path in staging_paths:
            rollback.callback(files.remove_own, spark, path)
        yield staging_paths
        backup_moves = [
            (path, build_sibling_path(path, BACKUP_DIR + "/{}"))
            for path in targets
            if files.exists(spark, path)
        ]
        for source, target in [*backup_moves, *zip(staging_paths, targets)]:
            files.move(spark, source, target)
            rollback.callback(files.move, spark, target, source)
        rollback.pop_all()
    for path, backup_path in backup_moves:
        log.info("the earlier output at %s is kept as %s", path, backup_path)
