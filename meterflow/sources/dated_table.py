"""Parquet tables partitioned by date and hash bucket, with partition-level updates."""

import json
from collections import Counter
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.operators.dealing import (
    PARTITION_COLUMNS,
    deal_parts,
    fits_in_task,
    sized_input_splits,
)
from meterflow.operators.frames import empty_df
from meterflow.sources import folders

type Grain = Literal["day", "week"]
type Change = Callable[[DataFrame], DataFrame]

# Takes the columns to prepend to its keys, then its inputs. It may only combine rows with the same
# period and `bucketed_by` values. If no columns are given, it must handle key skew itself.
type Combine = Callable[..., DataFrame]

# Periods are named by start date. Rows with a null timestamp use this name, which sorts last.
UNDATED = "undated"

ROWS_PER_PART = 4_000_000

# Number of hash slices per partition whose row counts are used to detect key skew.
_SLICES = 256


@dataclass(frozen=True)
class PeriodsFrom:
    """All periods from `first` onward, including the undated period."""

    first: str

    def __contains__(self, period: str) -> bool:
        return period >= self.first


ALL_PERIODS = PeriodsFrom("")


class _Manifest(NamedTuple):
    """The active copy of each `<period>_<bucket>`, and each period's bucket count and size.

    A size includes every row received since the period was last counted, even updates.
    """

    copies: dict[str, str]
    buckets: dict[str, int]
    sizes: dict[str, int]

    def buckets_of(self, period: str) -> int:
        return self.buckets.get(period, 1)


@dataclass(frozen=True)
class _DatedStore:
    spark: SparkSession
    path: str
    schema: StructType
    dated_by: str
    grain: Grain = "day"

    def periods_of(self, rows: DataFrame) -> dict[str, int]:
        """Count the given rows by period."""
        return dict(rows.groupBy(self._period()).count().collect())

    def _period(self) -> Column:
        day = F.to_date(self.dated_by)
        period_start = day if self.grain == "day" else F.trunc(day, self.grain)
        return F.coalesce(period_start.cast("string"), F.lit(UNDATED)).alias("period")

    def _read_folders(self, names: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in names]
        if not paths:
            return empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


class AppendOnlyTable(_DatedStore):
    """An append-only table with `period=<date>` partitions, written in numbered batches."""

    def read(self, periods: Container[str] = ALL_PERIODS) -> DataFrame:
        """Read the given periods. Other periods are pruned without listing their files."""
        entries = (
            name.partition("=") for name in folders.list_entries(self.spark, self.path)
        )
        existing_periods = (
            period for column, _, period in entries if column == "period"
        )
        return self._read_folders(
            f"period={period}" for period in existing_periods if period in periods
        )

    def put_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch. Replaying a batch overwrites its rows."""
        batch_df = rows.select(
            *self.schema.names, self._period(), F.lit(batch_id).alias("batch")
        )
        _replacing(batch_df, "period", "batch").parquet(self.path)


@dataclass(frozen=True)
class DatedTable(_DatedStore):
    """A table with one partition (`part`) per period and hash bucket of the `bucketed_by` columns.

    Each partition alternates between two copies, `a` and `b`. An update reads the active copies of
    the affected partitions, writes the inactive ones, and commits them in a new manifest. Rows are
    therefore written once, cost scales with the update rather than the table, and updates are
    atomic for readers even if interrupted. Concurrent writers are not supported.

    Each period has enough buckets to target `rows_per_part`. An update that would exceed twice that
    size rebuckets just that period, so partitions stay small as the table grows.
    """

    bucketed_by: Sequence[str] = ()
    rows_per_part: int = ROWS_PER_PART

    def read(self, periods: Container[str] = ALL_PERIODS) -> DataFrame:
        """Read the given periods. Other periods are pruned without listing their files."""
        manifest = self._contents()
        return self._read_parts(manifest, _parts_in_periods(manifest, periods))

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that `rows` map to."""
        manifest = self._contents()
        return self._read_parts(manifest, self._parts_of(rows, manifest))

    def create(self, rows: DataFrame) -> None:
        """Create the table from `rows`. Raise FileExistsError if the folder is not empty."""
        if folders.list_entries(self.spark, self.path):
            raise FileExistsError(f"{self.path} is not empty")
        manifest = self._suited_to(self._contents(), rows)
        with sized_input_splits(rows.sparkSession, sum(manifest.sizes.values())):
            self._replace(
                manifest, (), self._combined(manifest, lambda _, df: df, rows)
            )

    def overwrite(self, rows: DataFrame, periods: Container[str]) -> None:
        """Overwrite the given periods with `rows`."""
        self.rewrite(periods, lambda _: rows)

    def rewrite(self, periods: Container[str], change: Change) -> None:
        """Rewrite the given periods by applying `change`, whose output must stay within them.

        Rewriting `ALL_PERIODS` also rebuckets each period based on its current row count.
        """
        manifest = self._contents()
        parts = _parts_in_periods(manifest, periods)
        existing_df = self._read_parts(manifest, parts)
        if periods == ALL_PERIODS:
            manifest = self._suited_to(manifest, existing_df)
        self._replace(manifest, parts, self._rebalanced(manifest, change(existing_df)))

    def condense(self, combine: Combine) -> None:
        """Compact and rebucket the table, applying `combine` to all rows in a single shuffle."""
        existing_df = self.read()
        manifest = self._suited_to(self._contents(), existing_df)
        with sized_input_splits(self.spark, sum(manifest.sizes.values())):
            self._replace(
                manifest,
                manifest.copies,
                self._combined(manifest, combine, existing_df),
            )

    def rewrite_around(self, rows: DataFrame, change: Change) -> None:
        """Rewrite the partitions that `rows` map to by applying `change` to their existing rows.

        If a period needs rebucketing, `change` receives all of its partitions.
        """
        self._replace_around(
            rows,
            lambda manifest, existing_df: self._rebalanced(
                manifest, change(existing_df)
            ),
        )

    def merge(self, rows: DataFrame, combine: Combine) -> None:
        """Merge `rows` into the partitions they map to using `combine`, shuffling each row once.

        `rows` is evaluated several times, so it should be materialized first.
        """
        self._replace_around(
            rows,
            lambda manifest, existing_df: self._combined(
                manifest, combine, existing_df, rows
            ),
        )

    def _replace_around(
        self, rows: DataFrame, build_output: Callable[[_Manifest, DataFrame], DataFrame]
    ) -> None:
        manifest = self._contents()
        if incoming_counts := self._parts_of(rows, manifest):
            new_manifest = self._with_room(manifest, incoming_counts)
            rebucketed = {
                name
                for name, n in new_manifest.buckets.items()
                if n != manifest.buckets_of(name)
            }
            parts = incoming_counts.keys() | _parts_in_periods(manifest, rebucketed)
            row_count = sum(
                new_manifest.sizes[period] for period in set(map(_period_of, parts))
            )
            with sized_input_splits(self.spark, row_count):
                self._replace(
                    new_manifest,
                    parts,
                    build_output(new_manifest, self._read_parts(manifest, parts)),
                )

    def _combined(
        self, manifest: _Manifest, combine: Combine, *inputs: DataFrame
    ) -> DataFrame:
        """Shuffle the inputs to the tasks that write their `part`, and combine them there.

        A hot `bucketed_by` key within a period would overload one task, so skewed partitions are
        combined across all tasks and rebalanced by `part` afterwards.
        """
        if not self.bucketed_by:
            return self._rebalanced(manifest, combine((), *inputs))
        part = self._part(manifest)
        key_hash = F.xxhash64(F.lit(1), *self.bucketed_by)
        sliced_dfs = (
            df.select(part, F.pmod(key_hash, _SLICES).alias("slice")) for df in inputs
        )
        slice_counts = (
            reduce(DataFrame.union, sliced_dfs).groupBy("part", "slice").count()
        )
        part_stats = sorted(
            slice_counts.groupBy("part").agg(F.sum("count"), F.max("count")).collect()
        )
        unskewed_sizes = {
            name: size
            for name, size, max_slice in part_stats
            if fits_in_task(max_slice)
        }
        is_skewed = part.isin(
            [name for name, _, _ in part_stats if name not in unskewed_sizes]
        )

        repartitioned_dfs = (
            deal_parts(df.filter(~is_skewed), part, unskewed_sizes, key_hash)
            for df in inputs
        )
        unskewed_df = combine(PARTITION_COLUMNS, *repartitioned_dfs).select(
            *self.schema.names, part
        )
        if len(unskewed_sizes) == len(part_stats):
            return unskewed_df
        skewed_df = combine((), *(df.filter(is_skewed) for df in inputs))
        return unskewed_df.union(self._rebalanced(manifest, skewed_df))

    def _rebalanced(self, manifest: _Manifest, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names, self._part(manifest)).hint(
            "rebalance", "part"
        )

    def _replace(
        self, manifest: _Manifest, parts: Container[str], output_df: DataFrame
    ) -> None:
        parts_in_a = "', '".join(
            part for part, copy in manifest.copies.items() if copy == "a"
        )
        inactive_copy = F.expr(f"if(part IN ('{parts_in_a}'), 'b', 'a')")
        output_df = output_df.withColumn(
            "part", F.concat_ws("_", "part", inactive_copy)
        )
        observation = Observation()
        _replacing(
            output_df.observe(observation, F.collect_set("part")), "part"
        ).parquet(self.path)

        (written_names,) = observation.get.values()
        new_copies = dict(name.rsplit("_", 1) for name in written_names)
        unchanged_copies = {
            part: copy for part, copy in manifest.copies.items() if part not in parts
        }
        if conflicts := sorted(new_copies.keys() & unchanged_copies.keys()):
            raise ValueError(
                f"The change moved rows into {conflicts[0]}, which it did not read"
            )
        self._publish(manifest._replace(copies=unchanged_copies | new_copies))

    def _publish(self, manifest: _Manifest) -> None:
        version = max(map(int, self._notes()), default=0) + 1
        with folders.publishing(
            self.spark, f"{self.path}/_contents/{version:08d}"
        ) as staging_path:
            folders.write_marker(
                self.spark, staging_path, json.dumps(manifest._asdict())
            )

    def _notes(self) -> list[str]:
        return list(
            filter(
                str.isdigit, folders.list_entries(self.spark, f"{self.path}/_contents")
            )
        )

    def _contents(self) -> _Manifest:
        if versions := self._notes():
            manifest_json = folders.read_marker(
                self.spark, f"{self.path}/_contents/{versions[-1]}"
            )
            return _Manifest(**json.loads(manifest_json))
        if any(
            name.startswith("period=")
            for name in folders.list_entries(self.spark, self.path)
        ):
            raise ValueError(
                f"{self.path} is plain Parquet: read it, and create a table from it"
            )
        return _Manifest({}, {}, {})

    def _suited_to(self, manifest: _Manifest, rows: DataFrame) -> _Manifest:
        sizes = self.periods_of(rows) if self.bucketed_by else {}
        buckets = {period: self._buckets_for(size) for period, size in sizes.items()}
        return _Manifest(manifest.copies, buckets, sizes)

    def _with_room(
        self, manifest: _Manifest, incoming_counts: Mapping[str, int]
    ) -> _Manifest:
        """Add incoming row counts to the sizes, then recount and resize periods over the limit."""
        new_counts = Counter()
        for part, count in incoming_counts.items():
            new_counts[_period_of(part)] += count
        sizes = dict(Counter(manifest.sizes) + new_counts)
        buckets = dict(manifest.buckets)
        oversized = {
            p
            for p in new_counts
            if sizes[p] > 2 * self.rows_per_part * manifest.buckets_of(p)
        }
        if oversized and self.bucketed_by:
            existing_counts = Counter(self.periods_of(self.read(oversized)))
            for period in oversized:
                sizes[period] = existing_counts[period] + new_counts[period]
                buckets[period] = self._buckets_for(
                    max(existing_counts[period], new_counts[period])
                )
        return _Manifest(manifest.copies, buckets, sizes)

    def _buckets_for(self, size: int) -> int:
        """Return a power-of-two bucket count, to limit the distinct counts across periods."""
        return 1 << ((size - 1) // self.rows_per_part).bit_length()

    def _part(self, manifest: _Manifest) -> Column:
        period, num_buckets = self._period(), F.lit(1)
        for count in set(manifest.buckets.values()) - {1}:
            matching_periods = [
                name for name, n in manifest.buckets.items() if n == count
            ]
            num_buckets = F.when(period.isin(matching_periods), count).otherwise(
                num_buckets
            )
        bucket = F.pmod(F.xxhash64(F.lit(0), *self.bucketed_by), num_buckets)
        return F.concat_ws("_", period, bucket).alias("part")

    def _parts_of(self, rows: DataFrame, manifest: _Manifest) -> dict[str, int]:
        return dict(rows.groupBy(self._part(manifest)).count().collect())

    def _read_parts(self, manifest: _Manifest, parts: Container[str]) -> DataFrame:
        copies = manifest.copies.items()
        return self._read_folders(
            f"part={part}_{copy}" for part, copy in copies if part in parts
        )


def _period_of(part: str) -> str:
    return part.partition("_")[0]


def _parts_in_periods(manifest: _Manifest, periods: Container[str]) -> set[str]:
    return {part for part in manifest.copies if _period_of(part) in periods}


def _replacing(rows: DataFrame, *partitions: str) -> DataFrameWriter:
    """Return a writer that dynamically overwrites only the partitions present in `rows`."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.option("compression", folders.COMPRESSION_CODEC).partitionBy(
        *partitions
    )
