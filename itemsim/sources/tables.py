"""Table sources and sinks: Parquet reads, line dumps, source fallback,
replace-after-success writes and skip-if-complete stages."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.session import folders_named, is_complete_table, path_exists, remove_own_folder, rename_folder


class MissingSourceError(FileNotFoundError):
    """None of the candidate input paths exists."""


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored Parquet table."""
    return spark.read.parquet(path)


def table_path(base: str, name: str) -> str:
    """Where table ``name`` lives under a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A dump of one record per line as ``(line_no, line)``.

    Parquet line tables are read as they are; plain text files get a unique
    (not dense) ``line_no`` without any global sort.
    """
    if path.endswith(".parquet"):
        return spark.read.parquet(path).select("line_no", "line")
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )


def first_existing(spark: SparkSession, candidates: Sequence[str]) -> str:
    """The first candidate path that exists; an error naming all of them otherwise."""
    for path in candidates:
        if path_exists(spark, path):
            return path
    raise MissingSourceError("no input found at any of: " + ", ".join(candidates))


def restore_table(spark: SparkSession, path: str) -> bool:
    """Give a table its name back if ``replace_table`` died between its two renames.

    The newest former version takes the place of a missing table. Returns
    whether one did; an existing table stays as it is.
    """
    path = path.rstrip("/")
    former = [] if path_exists(spark, path) else folders_named(spark, f"{path}._former-")
    if former:
        rename_folder(spark, former[-1], path)
    return bool(former)


def replace_table(df: DataFrame, path: str) -> str:
    """Replace the table at ``path`` with ``df`` once ``df`` has been fully written.

    The rows go to a staging folder next to the target. Then the old table is
    renamed aside, the staged one takes its name, and only after that the old
    one is deleted. If the swap fails the old table gets its name back, and if
    the process dies in between, ``restore_table`` does so at the next start.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    restore_table(spark, path)
    run = uuid.uuid4().hex[:12]
    staging, former = f"{path}._staging-{run}", f"{path}._former-{run}"
    try:
        df.write.parquet(staging)
    except Exception:
        remove_own_folder(spark, staging)
        raise
    had_table = path_exists(spark, path)
    if had_table:
        rename_folder(spark, path, former)
    try:
        rename_folder(spark, staging, path)
    except Exception:
        if had_table:
            rename_folder(spark, former, path)
        raise
    if had_table:
        remove_own_folder(spark, former)
    return path


def build_unless_complete(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> bool:
    """Run a stage only when its output lacks a committed ``_SUCCESS`` marker.

    Returns True when the stage ran. A folder left by an interrupted write has
    no marker and is rebuilt.
    """
    if is_complete_table(spark, path):
        return False
    build().write.mode("overwrite").parquet(path)
    return True
