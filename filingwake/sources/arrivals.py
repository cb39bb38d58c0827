"""A log of the files that land in a directory tree. Each file has an offset that a stream can resume from.

The log stores a watermark per directory: the latest modification time, the file count and a checksum of the paths.
If the files up to that time still match the watermark, the new files are exactly those with a later timestamp.
Each poll therefore compares one row per directory and doesn't read previously logged file entries.

Paths are checked against the log only for directories where a file was backdated, touched or removed, and only in
polls since the directory first appeared. There is no maximum file age; a removed file that lands again may be re-logged.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract

from filingwake.operators.dedupe import filter_new_keys
from filingwake.operators.joins import attach
from filingwake.operators.ranking import assign_row_numbers
from filingwake.scratch import checkpoint
from filingwake.sources import files
from filingwake.sources.folder import ARRIVAL_ORDER

_FILES_SCHEMA = (
    "offset bigint, folder string, file_path string, landed_at timestamp, size bigint"
)
_WATERMARKS_SCHEMA = "folder string, mark struct<newest: timestamp, files: bigint, checksum: bigint>, first_look int"


class Poll(NamedTuple):
    """A poll that updated the log, covering the file offsets from `start` (inclusive) to `end` (exclusive)."""

    number: int
    start: int
    end: int


@dataclass(frozen=True)
class ArrivalLog:
    """A single-writer, single-reader log at `path`. One atomic rename commits each poll's files and watermarks."""

    spark: SparkSession
    path: str

    @property
    def committed(self) -> int:
        """The offset of the first file that the reader hasn't finished processing."""
        return files.get_latest_marker(self.spark, f"{self.path}/_committed") or 0

    def commit(self, offset: int) -> None:
        """Record that the reader has processed all files before `offset`."""
        files.mark(self.spark, f"{self.path}/_committed", offset)

    def between(self, start: int, end: int) -> DataFrame:
        """Return the files with offsets in [`start`, `end`). Replaying a range returns the same files."""
        polls = [
            poll for poll in self._looks() if poll.start < end and start < poll.end
        ]
        return self._read("files", _FILES_SCHEMA, polls).where(
            col("offset").between(start, end - 1)
        )

    def record(self, listing: DataFrame) -> int:
        """Append the new files from a `list_files` result in arrival order and return the log's end offset."""
        polls = self._looks()
        poll_number, start = (polls[-1].number + 1, polls[-1].end) if polls else (0, 0)
        listed_files = listing.withColumn(
            "folder", regexp_extract("file_path", "(?s)(.*)/", 1)
        )
        dir_status = checkpoint(
            _compare_watermarks(
                listed_files,
                self._read("marks", _WATERMARKS_SCHEMA, polls[-1:]),
                poll_number,
            )
        )
        changed_dirs = dir_status.where("is_changed")
        n_changed, first_poll_to_check = changed_dirs.selectExpr(
            "count(*)", "min(first_look) FILTER (WHERE in_doubt)"
        ).first()
        if not n_changed:
            return start

        new_files = attach(
            listed_files,
            changed_dirs.select("folder", "newest", "in_doubt"),
            ["folder"],
            spread=["file_path"],
        )
        new_files = new_files.where("in_doubt OR newest IS NULL OR landed_at > newest")
        if first_poll_to_check is not None:
            logged_files = self._read(
                "files",
                _FILES_SCHEMA,
                [poll for poll in polls if poll.number >= first_poll_to_check],
            )
            files_to_exclude = attach(
                logged_files,
                changed_dirs.where("in_doubt").select("folder"),
                ["folder"],
                spread=["file_path"],
            )
            new_files = filter_new_keys(new_files, files_to_exclude, ["file_path"])
        new_files, n_new = assign_row_numbers(
            new_files.select("folder", *listing.columns), "offset", ARRIVAL_ORDER
        )

        def write_poll(staging_dir: str) -> None:
            new_files.withColumn("offset", col("offset") + start).write.parquet(
                f"{staging_dir}/files"
            )
            dir_status.select("folder", "mark", "first_look").write.parquet(
                f"{staging_dir}/marks"
            )

        files.write_atomically(
            self.spark,
            self._folder(Poll(poll_number, start, start + n_new)),
            write_poll,
            replace=False,
        )
        return start + n_new

    def _looks(self) -> list[Poll]:
        names = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("look-")
        ]
        return sorted(Poll(*map(int, name.split("-")[1:])) for name in names)

    def _folder(self, poll: Poll) -> str:
        return f"{self.path}/look-{poll.number}-{poll.start}-{poll.end}"

    def _read(self, subdir: str, schema: str, polls: list[Poll]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self._folder(poll)}/{subdir}" for poll in polls]
        )


def _compare_watermarks(
    listed_files: DataFrame, watermarks: DataFrame, poll_number: int
) -> DataFrame:
    """Return each directory's next watermark (`mark`), previous timestamp (`newest`), `is_changed` and `in_doubt`.

    A directory that is now empty keeps its watermark, in case its files reappear.
    """

    def build_watermark_sql(condition: str) -> str:
        fields = {
            "newest": "max(landed_at)",
            "files": "count(*)",
            "checksum": "bit_xor(xxhash64(file_path))",
        }
        return f"struct({', '.join(f'{agg_expr} FILTER (WHERE {condition}) AS {name}' for name, agg_expr in fields.items())})"

    joined = attach(
        listed_files,
        watermarks.select("folder", "mark.newest"),
        ["folder"],
        "left",
        spread=["file_path"],
    )
    current_watermarks = joined.groupBy("folder").agg(
        expr(build_watermark_sql("true")).alias("whole"),
        expr(build_watermark_sql("landed_at <= newest")).alias("older"),
    )
    return current_watermarks.join(watermarks, "folder", "full").selectExpr(
        "folder",
        "nvl(whole, mark) AS mark",
        "mark.newest",
        f"nvl(first_look, {poll_number}) AS first_look",
        "nvl(whole, mark) IS DISTINCT FROM mark AS is_changed",
        "nvl(older != mark, false) AS in_doubt",
    )
