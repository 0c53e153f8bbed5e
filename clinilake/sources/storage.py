"""Where jobs keep their tables, and how a set of tables is replaced atomically.

A *layer* (the bronze tables, the CDM warehouse, a concept map) lives under a
root folder as generations: each write goes into a fresh folder
``<root>/gen-<nanoseconds>-<uuid>`` and is published by writing a ``_COMMITTED`` marker
last.  Readers open the newest committed generation, so a job stopped halfway
leaves nothing visible and a rerun never sees a mix of old and new tables.

:func:`publish` also removes what it replaces, and what a failed build wrote.  It
removes only folders that this process made; those of other processes are named by
:func:`leftovers` and in a log line, for an operator to remove.

Shared folders are named by the session: ``spark.checkpoint.dir`` (the cluster's
shared checkpoint folder) unless ``clinilake.work.dir`` is set.
"""

from __future__ import annotations

import atexit
import logging
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"
WORK_DIR_CONF = "clinilake.work.dir"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(name, modification time) of the sub-folders of ``path``; [] when absent."""
    fs, p = _jvm_fs(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), int(s.getModificationTime()))
            for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _jvm_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, p = _jvm_fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _jvm_fs(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """A fingerprint of input files (names, sizes, modification times)."""
    parts = []
    for path in paths:
        fs, p = _jvm_fs(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}:absent")
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            s = it.next()
            parts.append(f"{s.getPath().toString()}:{s.getLen()}:{s.getModificationTime()}")
    return str(uuid.uuid5(uuid.NAMESPACE_URL, "|".join(sorted(parts))))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this library's tables, from the session settings."""
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")  # shared as well, and always set
    return root.rstrip("/") + "/clinilake"


#: The folders that this process made, and those of them that each open ``scratch`` block will remove.
_made: set[str] = set()
_scratch: list[list[str]] = []


def new_generation(root: str) -> str:
    path = f"{root.rstrip('/')}/gen-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def discard(spark: SparkSession, path: str) -> bool:
    """Remove a folder that :func:`new_generation` named in this process; leave any other alone."""
    if path not in _made:
        return False
    fs, p = _jvm_fs(spark, path)
    fs.delete(p, True)
    _made.discard(path)
    return True


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch folders named inside the block at its end, once results are stored."""
    _scratch.append([])
    try:
        yield
    finally:
        for path in _scratch.pop():
            discard(spark, path)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A folder for intermediate rows.  Outside a ``scratch`` block it stays until the
    process ends, since tables may still be read from it."""
    path = new_generation(f"{work_dir(spark)}/{name}")
    if _scratch:
        _scratch[-1].append(path)
    else:
        fs, p = _jvm_fs(spark, path)
        atexit.register(lambda: path in _made and fs.delete(p, True))
    return path


def commit(spark: SparkSession, generation: str, note: str = "") -> None:
    write_marker(spark, f"{generation}/{COMMIT_MARKER}", note)


def leftovers(spark: SparkSession, root: str) -> list[str]:
    """The generations under ``root`` that readers don't open: replaced ones and those of stopped runs."""
    current = current_generation(spark, root)
    found = [f"{root.rstrip('/')}/{name}" for name, _ in list_dirs(spark, root) if name.startswith("gen-")]
    return sorted(path for path in found if path != current)


def publish(spark: SparkSession, root: str, fill: Callable[[str], object], note: Callable[[object], str] = str) -> tuple[str, object]:
    """Let ``fill`` write a new generation, switch readers over to it, and remove the replaced one.

    Returns the generation and what ``fill`` returned; ``note`` makes the text of the
    commit marker from that.  If ``fill`` fails, readers keep the old generation."""
    generation, finished = new_generation(root), False
    try:
        with scratch(spark):
            result = fill(generation)
        commit(spark, generation, note(result))
        finished = True
    finally:
        if not finished:
            discard(spark, generation)
    kept = [path for path in leftovers(spark, root) if not discard(spark, path)]
    if kept:
        logging.getLogger("clinilake.storage").warning("folders of other processes that can be removed: %s", ", ".join(kept))
    return generation, result


def current_generation(spark: SparkSession, root: str) -> str | None:
    """The newest committed generation under ``root``, or None."""
    gens = sorted((n for n, _ in list_dirs(spark, root) if n.startswith("gen-")),
                  reverse=True)
    for name in gens:
        path = f"{root.rstrip('/')}/{name}"
        if exists(spark, f"{path}/{COMMIT_MARKER}"):
            return path
    return None
