"""Tests for distributed directory listing and the arrival log, which assigns each new file a single offset."""

import os

import pytest
from pyarrow import fs
from pyspark.sql.functions import col, spark_partition_id

from filingwake.sources import folder
from filingwake.sources.arrivals import ArrivalLog
from filingwake.sources.folder import FOLDER_FEEDS, list_files
from filingwake.sources.folder_times import FolderTimestampIndex
from filingwake.streaming.runner import Schedule
from tests.support import assert_rows_equal, corrupt_parquet_files


def write_files_with_mtimes(root, mtimes):
    for path, mtime in mtimes.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(path)
        os.utime(root / path, (mtime, mtime))


@pytest.fixture
def look(spark, tmp_path):
    """Return a function that writes files, lists all but the `excluded` paths, and returns the newly logged paths."""
    log = ArrivalLog(spark, f"{tmp_path}/log")

    def write_and_scan(mtimes, excluded=()):
        write_files_with_mtimes(tmp_path / "tree", mtimes)
        end = log.record(
            list_files(spark, f"{tmp_path}/tree", ".txt").where(
                ~col("file_path").isin(list(excluded))
            )
        )
        new_entries = sorted(
            log.between(log.committed, end).select("offset", "file_path").collect()
        )
        assert [offset for offset, _ in new_entries] == list(range(log.committed, end))
        log.commit(end)
        return [path for _, path in new_entries]

    return write_and_scan


def test_directory_listing_is_distributed_across_tasks(spark, tmp_path):
    paths = [
        f"{year}/QTR{quarter}/{n}.txt"
        for year in range(2019, 2025)
        for quarter in "1234"
        for n in range(20)
    ]
    write_files_with_mtimes(tmp_path, dict.fromkeys(paths, 0))
    files_df = list_files(spark, str(tmp_path), ".txt")
    assert_rows_equal(
        files_df.select("file_path", "size"), [(path, len(path)) for path in paths]
    )
    partition_sizes = [
        size for _, size in files_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) >= 8 and max(partition_sizes) <= len(paths) / 4


@pytest.mark.parametrize("mounted", [True, False], ids=["streamed", "listed at once"])
def test_walk_defers_folders_beyond_entry_limit(tmp_path, monkeypatch, mounted):
    monkeypatch.setattr(folder, "ENTRIES_PER_WALK", 3 * folder.ENTRIES_PER_FOLDER)
    write_files_with_mtimes(
        tmp_path, {"top.txt": 1, "top.htm": 1, **{f"{i}/a.txt": 1 for i in range(9)}}
    )
    filesystem, root = (fs.LocalFileSystem(), str(tmp_path))
    if not mounted:
        filesystem, root = (
            fs.SubTreeFileSystem(str(tmp_path.parent), filesystem),
            tmp_path.name,
        )
    entries = [entry[:2] for entry in folder._walk(filesystem, root, "", ".txt")]
    assert_rows_equal(
        entries, [("top.txt", False), *((f"{i}/", True) for i in range(9))]
    )


def test_detects_in_order_arrivals_without_reading_log(look, tmp_path):
    assert look({"b/1.txt": 10, "a/2.txt": 10, "top.txt": 5}) == [
        "top.txt",
        "a/2.txt",
        "b/1.txt",
    ]
    corrupt_parquet_files(tmp_path / "log/look-0-0-3/files")
    assert look({}) == [] and len(list(tmp_path.glob("log/look-*"))) == 1
    assert look({"a/1.txt": 11, "old folder/1.txt": 1, "later.txt": 6}) == [
        "old folder/1.txt",
        "later.txt",
        "a/1.txt",
    ]


def test_handles_backdated_tied_touched_and_removed_files(look, tmp_path):
    look({"settled/1.txt": 1})
    corrupt_parquet_files(tmp_path / "log/look-0-0-1/files")
    look({"a/1.txt": 10, "a/2.txt": 20})
    assert look({"a/early.txt": 5, "a/tied.txt": 20, "a/3.txt": 30}) == [
        "a/early.txt",
        "a/tied.txt",
        "a/3.txt",
    ]
    assert look({"a/1.txt": 40}) == []
    assert look({"a/swapped.txt": 20}, excluded=["a/2.txt", "settled/1.txt"]) == [
        "a/swapped.txt"
    ]
    assert look({}) == []


def changed_paths(index, root):
    with index.changed_files(str(root), ".txt") as files_df:
        return sorted(row.file_path for row in files_df.collect())


def test_relists_only_changed_folders(spark, tmp_path):
    index = FolderTimestampIndex(spark, f"{tmp_path}/times", settle_seconds=0)
    root = tmp_path / "tree"
    write_files_with_mtimes(
        root,
        dict.fromkeys(
            ["top.txt", "a/deep/1.txt", "a/2.txt", "_b/3.txt", "_b/3.htm"], 10
        ),
    )
    assert changed_paths(index, root) == [
        "_b/3.txt",
        "a/2.txt",
        "a/deep/1.txt",
        "top.txt",
    ]
    assert changed_paths(index, root) == [] and not (tmp_path / "times/2").exists()

    # Simulate a copy that preserves file and folder timestamps.
    original_stat = (root / "a/deep").stat()
    write_files_with_mtimes(root, {"a/deep/old.txt": 1, "a/deep/new/er/4.txt": 1})
    os.utime(root / "a/deep", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert changed_paths(index, root) == [
        "a/deep/1.txt",
        "a/deep/new/er/4.txt",
        "a/deep/old.txt",
    ]
    (root / "_b").rename(root / "a/moved")
    assert changed_paths(index, root) == ["a/2.txt", "a/moved/3.txt", "top.txt"]


def test_relists_folder_until_stable_and_successfully_processed(spark, tmp_path):
    delayed_index = FolderTimestampIndex(
        spark, f"{tmp_path}/times", settle_seconds=3600
    )
    root = tmp_path / "tree"
    write_files_with_mtimes(root, {"1.txt": 10})
    assert changed_paths(delayed_index, root) == ["1.txt"]
    index = FolderTimestampIndex(spark, delayed_index.path, settle_seconds=0)
    with pytest.raises(RuntimeError, match="stopped"), index.changed_files(
        str(root), ".txt"
    ) as files_df:
        assert_rows_equal(files_df, list_files(spark, str(root), ".txt"))
        raise RuntimeError("stopped")
    assert changed_paths(index, root) == ["1.txt"]


@pytest.mark.parametrize(
    "settle_seconds", [None, 0], ids=["whole tree", "changed folders"]
)
def test_failed_stream_resumes_from_committed_offset(spark, tmp_path, settle_seconds):
    batches = []

    def process_batch(batch_df, batch_id):
        batches.append((batch_id, sorted(row.file_text for row in batch_df.collect())))
        if len(batches) == 2:
            raise RuntimeError("stopped")

    def run_stream():
        feed = FOLDER_FEEDS["filing_files"]
        runner = Schedule(files_per_batch=2, settle_seconds=settle_seconds)
        runner.follow_folder(
            spark, feed, f"{tmp_path}/tree", process_batch, f"{tmp_path}/log"
        )

    write_files_with_mtimes(
        tmp_path / "tree", {"a.txt": 4, "b.txt": 3, "c.txt": 2, "d.txt": 1}
    )
    with pytest.raises(RuntimeError, match="stopped"):
        run_stream()
    write_files_with_mtimes(tmp_path / "tree", {"e.txt": 0})
    run_stream()
    assert batches == [
        (0, ["c.txt", "d.txt"]),
        (2, ["a.txt", "b.txt"]),
        (2, ["a.txt", "b.txt"]),
        (4, ["e.txt"]),
    ]
