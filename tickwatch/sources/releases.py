"""Tables whose parts change together.

A job writes each new part to a folder of its own and then publishes a release:
a short list that says which folder holds each part. A list appears by one
rename, so readers find all outputs of a run or none, and a job that dies
halfway leaves the last release as it was. Parts that a release doesn't change
keep their folders. Folders that no release names any more are left for the
storage's own clean-up. The file system needs atomic renames.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import Iterable, Mapping

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Release:
    """The folder of each part; number 0 stands for a table without any release."""

    number: int = 0
    parts: Mapping[str, str] = field(default_factory=dict)


def new_folder(root: str) -> str:
    """A folder below ``root`` that no other run uses, for parts to be published."""
    return f"{root}/data/{uuid.uuid4().hex}"


def current_release(spark: SparkSession, root: str) -> Release:
    """The newest release of the table at ``root``."""
    lists = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/releases")
    files = lists.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(lists):
        return Release()
    names = [status.getPath().getName() for status in files.listStatus(lists)]
    # Lists that are still being written start with an underscore.
    number = max((int(name) for name in names if name.isdigit()), default=0)
    if not number:
        return Release()
    rows = spark.read.schema("part string, folder string").json(f"{root}/releases/{number:09d}").collect()
    return Release(number, {row.part: row.folder for row in rows})


def publish(spark: SparkSession, root: str, last: Release, changed: Mapping[str, str],
            removed: Iterable[str] = ()) -> Release:
    """Publish the release after ``last``, with the ``changed`` parts and without the ``removed`` ones.

    Fails if another job has published since ``last`` was read, so no change is lost.
    """
    gone = set(removed)
    parts = {part: folder for part, folder in last.parts.items() if part not in gone} | dict(changed)
    release = Release(last.number + 1, parts)
    staged = f"{root}/releases/_{uuid.uuid4().hex}"
    spark.createDataFrame(list(parts.items()), "part string, folder string").coalesce(1).write.json(staged)
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(staged), hadoop.Path(f"{root}/releases/{release.number:09d}")
    file_system = source.getFileSystem(spark._jsc.hadoopConfiguration())
    # Without options this rename refuses a target that exists.
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    hadoop.FileContext.getFileContext(file_system.getUri(), spark._jsc.hadoopConfiguration()) \
        .rename(source, target, options)
    return release
