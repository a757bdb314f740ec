"""Copies and deletes against an object store or shared file system, run inside tasks.

The target is any location ``pyarrow.fs`` can open (local or shared paths, HDFS,
S3 and other object stores).  Work is spread by Spark: each task handles the keys
of its partition and returns one outcome row per key, so one failure never stops
the others and the outcomes record what was achieved, not what was planned.
Copies overwrite whole objects and deletes of absent keys succeed, so a task that
Spark retries leaves the same state.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.session import run_dir

OUTCOME_SCHEMA = "key string, action string, hash string, batch bigint, error string"
MAX_DELETE_BATCH = 1000


def _open(target_root: str):
    from pyarrow import fs

    root = target_root
    if root.startswith("file:") and not root.startswith("file://"):
        root = "file://" + root[len("file:"):]
    if root.startswith("/"):
        return fs.LocalFileSystem(), root.rstrip("/")
    # Spark names the same S3 objects by the schemes of its own connectors.
    scheme, mark, rest = root.partition("://")
    if mark and scheme in ("s3a", "s3n"):
        root = f"s3://{rest}"
    try:
        filesystem, path = fs.FileSystem.from_uri(root)
    except (ValueError, NotImplementedError) as error:
        raise ValueError(f"cannot open {target_root}: use a full path or a file, hdfs, s3a, gs or abfs address") from error
    return filesystem, path.rstrip("/")


def object_name(key: str | None) -> str | None:
    """The path under the target root that holds a key; null for a key that leads above the root.

    Keys are plain text to an object store, but a file system would take ``a/../b`` and ``b`` for the
    same file.  So empty, ``.`` and ``..`` segments are written with percent signs, and a segment that
    starts with one gets another; all other keys are their own path.
    """
    if not key:
        return None
    depth, names = 0, []
    for part in key.split("/"):
        depth += -1 if part == ".." else part not in ("", ".")
        if depth < 0:
            return None
        names.append(f"%{part.replace('.', '2E')}" if part in ("", ".", "..") else f"%{part}" if part.startswith("%") else part)
    return "/".join(names)


def key_of(name: str) -> str:
    """The key that a path under the target root holds."""
    plain = {"%": "", "%2E": ".", "%2E2E": ".."}
    return "/".join(plain.get(part, part[1:] if part.startswith("%") else part) for part in name.split("/"))


def _stored_hash(filesystem, path: str, chunk_size: int = 1 << 20) -> tuple[str, int]:
    """Lower-case MD5 and size of a stored object, read in chunks."""
    digest, size = hashlib.md5(), 0
    with filesystem.open_input_stream(path) as source:
        while chunk := source.read(chunk_size):
            size += len(chunk)
            digest.update(chunk)
    return digest.hexdigest(), size


def copy_objects(uploads: DataFrame, target_root: str) -> DataFrame:
    """Write each row's ``content`` to ``target_root/key``; one outcome row per key.

    The outcome's hash is that of the bytes read back from the target.  Keys that would
    leave the root are rejected without touching the target.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _open(target_root)
        for pdf in batches:
            out = []
            for key, content in zip(pdf["key"], pdf["content"]):
                if (name := object_name(key)) is None:
                    out.append((key, "rejected", None, None, "key leaves the target root"))
                    continue
                path = f"{base}/{name}"
                try:
                    parent = path.rsplit("/", 1)[0]
                    filesystem.create_dir(parent, recursive=True)
                    with filesystem.open_output_stream(path) as sink:
                        sink.write(bytes(content) if content is not None else b"")
                    out.append((key, "copied", _stored_hash(filesystem, path)[0], None, None))
                except Exception as exc:  # one failed copy must not stop the rest
                    out.append((key, "failed", None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["key", "action", "hash", "batch", "error"])

    return uploads.select("key", "content").mapInPandas(run, OUTCOME_SCHEMA)


def delete_objects(deletes: DataFrame, target_root: str, batch_size: int = MAX_DELETE_BATCH) -> DataFrame:
    """Delete ``target_root/key`` for each row, in batches of at most ``batch_size`` keys.

    An absent object counts as deleted.  Each outcome row carries its batch number
    within the task.
    """
    size = max(1, min(batch_size, MAX_DELETE_BATCH))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = _open(target_root)
        batch_no = 0
        for pdf in batches:
            keys = list(pdf["key"])
            for start in range(0, len(keys), size):
                batch_no += 1
                out = []
                for key in keys[start : start + size]:
                    if (name := object_name(key)) is None:
                        out.append((key, "rejected", None, batch_no, "key leaves the target root"))
                        continue
                    path = f"{base}/{name}"
                    try:
                        if filesystem.get_file_info(path).type != pafs.FileType.NotFound:
                            filesystem.delete_file(path)
                        out.append((key, "deleted", None, batch_no, None))
                    except Exception as exc:  # one failed delete must not stop the rest
                        out.append((key, "failed", None, batch_no, f"{type(exc).__name__}: {exc}"))
                yield pd.DataFrame(out, columns=["key", "action", "hash", "batch", "error"])

    return deletes.select("key").mapInPandas(run, OUTCOME_SCHEMA)


def write_small_file(path: str, content: bytes = b"") -> None:
    """Writes one file from the caller, such as a mark that a folder is complete."""
    filesystem, target = _open(path)
    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(target) as sink:
        sink.write(content)


def folder_files(root: str) -> list[tuple[str, int]]:
    """Key and size of every file under a folder, listed by the caller; none when it is absent."""
    from pyarrow import fs as pafs

    filesystem, base = _open(root)
    try:
        infos = filesystem.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True))
    except FileNotFoundError:
        return []
    return sorted((i.path[len(base) + 1 :], i.size) for i in infos if i.type == pafs.FileType.File)


def list_objects(target_root: str) -> list[str]:
    """Keys under a target root (for checks on small targets)."""
    return [key_of(name) for name, _ in folder_files(target_root)]


LISTED = "path string, size bigint, is_dir boolean"
TASK_BYTES = 256 << 20


def list_tree(spark: SparkSession, root: str, work: str) -> DataFrame:
    """``path, size`` of every file under a folder, listed by rounds: each round lists the folders
    that the one before found, spread over all tasks.

    So neither a deep tree nor one top-level folder with most of the files is walked by one task.
    Rounds are written under ``work``; an absent folder gives no rows.
    """
    from pyarrow import fs as pafs

    def children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, _ = _open(root)
        for pdf in batches:
            for folder in pdf["path"]:
                found = filesystem.get_file_info(pafs.FileSelector(folder, recursive=False, allow_not_found=True))
                rows = [(i.path, max(i.size or 0, 0), i.type == pafs.FileType.Directory) for i in found]
                yield pd.DataFrame(rows, columns=["path", "size", "is_dir"]).astype({"size": "int64", "is_dir": "bool"})

    folders, level = spark.createDataFrame([(_open(root)[1],)], "path string"), 0
    while level == 0 or not folders.isEmpty():
        spread = folders.repartition(1 if level == 0 else spark.sparkContext.defaultParallelism)
        spread.mapInPandas(children, LISTED).write.parquet(f"{work}/level={level}")
        folders = spark.read.schema(LISTED).parquet(f"{work}/level={level}").where("is_dir").select("path")
        level += 1
    return spark.read.schema(LISTED).parquet(*[f"{work}/level={n}" for n in range(level)]).where("NOT is_dir").select("path", "size")


def content_manifest(spark: SparkSession, source_root: str, chunk_size: int = 1 << 20) -> DataFrame:
    """``key, hash, size`` of every file under ``source_root``; empty when it is absent.

    Unlike the binary-file source, this sees zero-byte files and names starting with '_' or '.'.
    Files are dealt to tasks of about ``TASK_BYTES`` each wherever they lie in the tree, and hashed
    in chunks, so no file is held whole in memory.
    """
    files = list_tree(spark, source_root, run_dir(spark, "listing"))
    total = files.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _open(source_root)
        for pdf in batches:
            rows = [(path[len(base) + 1 :], *_stored_hash(filesystem, path, chunk_size)) for path in pdf["path"]]
            yield pd.DataFrame(rows, columns=["key", "hash", "size"])

    parts = max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    return files.select("path").repartition(parts).mapInPandas(run, "key string, hash string, size bigint")
