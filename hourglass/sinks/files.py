"""Small file-system steps through Hadoop's FileSystem, on the driver.

Used for the known paths of a micro-batch (a write's completion marker, its
directories, a ledger entry), never for walking a data tree.  Only folders that
this process wrote itself can be removed.
"""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Full paths of folders that this process wrote, the only ones that ``remove_own`` removes.
_written: set[str] = set()


@lru_cache(maxsize=1)
def _path_class_and_conf(context: SparkContext):
    """Hadoop's path class and settings; looking a class up takes a call for each part of its name."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _fs_and_path(spark: SparkSession, path: str):
    path_class, conf = _path_class_and_conf(spark.sparkContext)
    p = path_class(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file or of all files in a folder."""
    fs, p = _fs_and_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def has_success_marker(spark: SparkSession, write_dir: str) -> bool:
    """Whether a write directory holds a ``_SUCCESS`` file directly."""
    return is_file(spark, f"{write_dir.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the directories directly below ``path`` (empty if absent)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def glob_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Directories matching a glob pattern (empty if none)."""
    fs, p = _fs_and_path(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return [s.getPath().toString() for s in found if s.isDirectory()]


def write_whole(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all; an older one is replaced."""
    fs, target = _fs_and_path(spark, path)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    draft = hadoop.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    out = fs.create(draft, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(fs.makeQualified(draft), fs.makeQualified(target), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small file's text, or None if there is no such file."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def move_write(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished folder of data files to ``target``, then mark it complete."""
    fs, from_path = _fs_and_path(spark, source)
    _, to_path = _fs_and_path(spark, target)
    fs.mkdirs(to_path.getParent())
    note_written(spark, target)
    if not fs.rename(from_path, to_path):
        raise OSError(f"cannot move {source} to {target}")
    fs.create(_fs_and_path(spark, f"{target}/_SUCCESS")[1], True).close()


def note_written(spark: SparkSession, path: str) -> None:
    """Remember a folder that this process has just written under a new name."""
    fs, p = _fs_and_path(spark, path)
    _written.add(fs.makeQualified(p).toString())


def remove_own(spark: SparkSession, path: str) -> bool:
    """Remove a folder if this process wrote it; any other is left as it is."""
    fs, p = _fs_and_path(spark, path)
    name = fs.makeQualified(p).toString()
    if name not in _written:
        return False
    fs.delete(p, True)
    _written.discard(name)
    return True
