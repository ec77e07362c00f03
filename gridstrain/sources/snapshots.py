"""Switching readers from one state of a stored table or model to the next in one step.

Data always goes to new folders. What counts is the newest *snapshot*: a small
text file that names them, written last and put in place by a rename. A run that
fails before that leaves everything as it was, and a reader sees either the old
state or the new one. Folders of older snapshots stay; readers may still use them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstrain.sources.tables import path_exists

_FOLDER = "snapshots"


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm.org.apache.hadoop.fs.Path


def _newest(spark: SparkSession, root: str) -> int:
    """Number of the newest snapshot; 0 if there is none."""
    folder = os.path.join(root, _FOLDER)
    if not path_exists(spark, folder):
        return 0
    files, path = _file_system(spark, folder)
    names = [f.getPath().getName() for f in files.listStatus(path(folder))]
    return max((int(n) for n in names if n.isdigit()), default=0)


def read_snapshot(spark: SparkSession, root: str) -> list[str] | None:
    """Lines of the newest snapshot under ``root``, if there is one."""
    newest = _newest(spark, root)
    if not newest:
        return None
    path = os.path.join(root, _FOLDER, f"{newest:012d}")
    return [r[0] for r in spark.read.text(path, wholetext=False).collect()]


def write_snapshot(spark: SparkSession, root: str, lines: list[str], after: int | None = None) -> None:
    """Make ``lines`` the newest snapshot.

    With ``after``, the number that the change started from (see
    :func:`snapshot_number`), it fails if another run has switched since.
    """
    number = (_newest(spark, root) if after is None else after) + 1
    folder = os.path.join(root, _FOLDER)
    files, path = _file_system(spark, folder)
    draft = path(os.path.join(folder, f"_{uuid.uuid4().hex}"))
    out = files.create(draft, False)
    out.write(bytearray("\n".join(lines).encode()))
    out.close()
    place = path(os.path.join(folder, f"{number:012d}"))
    if files.exists(place) or not files.rename(draft, place):
        files.delete(draft, False)
        raise RuntimeError(f"another run has changed {root}; run again")


def snapshot_number(spark: SparkSession, root: str) -> int:
    """Number of the newest snapshot, to be passed to :func:`write_snapshot` after a change."""
    return _newest(spark, root)


# ------------------------------------------------------------- tables by day

def _write_days(rows: DataFrame, root: str) -> dict[str, str]:
    """Write rows in new folders by day; the folder of each day."""
    name = uuid.uuid4().hex[:12]
    (rows.withColumn("day", F.to_date("timestamp")).hint("rebalance", "day")
     .write.partitionBy("day").parquet(os.path.join(root, "data", name)))
    files, path = _file_system(rows.sparkSession, root)
    found = [f.getPath().getName() for f in files.listStatus(path(os.path.join(root, "data", name)))]
    return {d.removeprefix("day="): os.path.join("data", name, d) for d in found if d.startswith("day=")}


def _read_days(spark: SparkSession, root: str, days: dict[str, str], schema) -> DataFrame:
    paths = [os.path.join(root, p) for p in days.values()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _held_days(spark: SparkSession, root: str) -> dict[str, str]:
    lines = read_snapshot(spark, root)
    return dict(line.split("\t") for line in lines if line) if lines else {}


def read_day_table(spark: SparkSession, root: str, schema) -> DataFrame:
    """The table whose newest snapshot lies under ``root``."""
    return _read_days(spark, root, _held_days(spark, root), schema)


def create_day_table(rows: DataFrame, root: str) -> None:
    """Make ``rows``, which have a ``timestamp``, the whole table under ``root``."""
    days = _write_days(rows, root)
    write_snapshot(rows.sparkSession, root, [f"{d}\t{p}" for d, p in sorted(days.items())])


def merge_day_table(new: DataFrame, root: str, keys: list[str]) -> dict[str, int]:
    """Put ``new`` rows, at most one for each key, in place of stored ones with equal ``keys``.

    Only days with new rows are read and written; ``new`` should be a written
    table, as it is read more than once. Returns how many rows were ``added``
    and how many ``replaced``.
    """
    spark, number = new.sparkSession, snapshot_number(new.sparkSession, root)
    held = _held_days(spark, root)
    touched = {str(r[0]) for r in new.select(F.to_date("timestamp")).distinct().collect()}
    before = _read_days(spark, root, {d: p for d, p in held.items() if d in touched}, new.schema)
    replaced = new.join(before.select(*keys), keys, "left_semi").count()
    days = _write_days(before.join(new.select(*keys), keys, "left_anti").unionByName(new), root)
    write_snapshot(spark, root, [f"{d}\t{p}" for d, p in sorted({**held, **days}.items())], number)
    return {"added": new.count() - replaced, "replaced": replaced}
