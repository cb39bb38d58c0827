"""Materialize expensive derived columns of a bucketed table, using the same bucketing and incremental updates."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, regexp_extract

from filingwake.sources import files
from filingwake.sources.buckets import Buckets
from filingwake.sources.table import Table

# Each segment adds a file per bucket, so the newest segments are compacted once the count exceeds this limit.
MAX_PARTS = 16

_SEGMENT_NAME_TEMPLATE = "from-{}-to-{}-buckets-{}"
_SEGMENT_NAME_PATTERN = _SEGMENT_NAME_TEMPLATE.format(*["([0-9]+)"] * 3)


class Segment(NamedTuple):
    """The rows that changed between source versions `since` and `until`, with `buckets` as the bucket count."""

    since: int
    until: int
    buckets: int


@dataclass(frozen=True)
class DerivedTable:
    """A materialized view of `derive` over the bucketed `source`, with one subdirectory of `folder` per `Segment`.

    `derive` must map each input row independently to exactly one row of `schema` and preserve the source's
    bucket column. It runs once per inserted or updated row; rebucketing and compaction only rewrite its output.
    Segments are immutable and committed by an atomic rename, so the next run resumes an interrupted one.
    Segments covered by a wider version range can be expired. Concurrent writers are not supported.
    """

    source: Table
    folder: str
    schema: str
    derive: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the derived rows for the source's current version and bucketing, materializing missing rows first."""
        version = self.source.version
        source = self.source.before(version)
        if not (buckets := source.buckets):
            raise ValueError(
                f"{source.path} isn't stored in buckets; load it into a warehouse or compact it."
            )
        if not (segments := self._stored_parts(version, buckets.count)):
            segments = [
                self._write(
                    self.derive(source.read()),
                    Segment(0, version, buckets.count),
                    in_place=True,
                )
            ]
        if (last := segments[-1]).until < version:
            segments.append(
                self._write(
                    self.derive(source.changes(last.until)),
                    Segment(last.until, version, last.buckets),
                )
            )
        if last.buckets != buckets.count or len(segments) > MAX_PARTS:
            merge_start = (
                self._first_to_merge(segments) if last.buckets == buckets.count else 0
            )
            segments[merge_start:] = [
                self._write(
                    self._scan(segments[merge_start:]),
                    Segment(segments[merge_start].since, version, buckets.count),
                )
            ]
        return self._scan(segments)

    def _stored_parts(self, version: int, n_buckets: int) -> list[Segment]:
        """Return the contiguous chain of identically bucketed segments from version 0 that gets closest to `version`."""
        matches = (
            re.fullmatch(_SEGMENT_NAME_PATTERN, name)
            for name in files.list_names(self.source.spark, self.folder)
        )
        segments = sorted(
            Segment(*map(int, match.groups())) for match in matches if match
        )
        widest_segments = {
            (segment.since, segment.buckets): segment
            for segment in segments
            if segment.until <= version
        }
        chains = [
            [segment] for segment in widest_segments.values() if segment.since == 0
        ]
        for chain in chains:
            while next_segment := widest_segments.get(
                (chain[-1].until, chain[-1].buckets)
            ):
                chain.append(next_segment)
        return max(
            chains,
            key=lambda chain: (chain[-1].until, chain[-1].buckets == n_buckets),
            default=[],
        )

    def _first_to_merge(self, segments: Sequence[Segment]) -> int:
        """Return the index of the oldest segment no larger than all later ones combined, else the second to last.

        This limits write amplification: a large segment is rewritten only when merging would double its size.
        """
        sizes = [
            files.size(self.source.spark, self._path(segment)) for segment in segments
        ]
        return next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(segments) - 2,
        )

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        buckets = self._buckets(segments[0])
        segment_names = ",".join(
            _SEGMENT_NAME_TEMPLATE.format(*segment) for segment in segments
        )
        df = buckets.read(
            self.source.spark, f"{self.folder}/{{{segment_names}}}", self.schema
        )
        if len(segments) == 1 or not self.source.has_updates():
            return df
        start_version = regexp_extract(
            "_metadata.file_path", f".*/{_SEGMENT_NAME_PATTERN}/", 1
        ).cast("int")
        latest_values = [
            max_by(name, "_since").alias(name)
            for name in df.drop(buckets.column).columns
        ]
        return (
            df.withColumn("_since", start_version)
            .groupBy(buckets.column)
            .agg(*latest_values)
            .select(df.columns)
        )

    def _write(self, df: DataFrame, part: Segment, in_place: bool = False) -> Segment:
        write_segment = partial(self._buckets(part).write, df, in_place=in_place)
        files.write_atomically(
            self.source.spark, self._path(part), write_segment, replace=False
        )
        return part

    def _buckets(self, part: Segment) -> Buckets:
        return Buckets(self.source.bucketed_by, part.buckets)

    def _path(self, part: Segment) -> str:
        return f"{self.folder}/{_SEGMENT_NAME_TEMPLATE.format(*part)}"
