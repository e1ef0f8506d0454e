"""A merge-on-read table on plain Parquet that keeps the latest row per key."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiplag.functions.columns import nan_to_null
from shiplag.operators.merging import append_by_name, keep_latest, upsert
from shiplag.operators.repeats import Repeats
from shiplag.schemas import ARRIVAL_ORDER, ORDER_ID
from shiplag.sources import files

MAX_CHANGE_DIRS = 32

_COMMITTED_DIR_PATTERN = re.compile(
    r"(?P<folder>.*/(?P<step>\d+)-(?P<kind>snapshot|changes|combined))/_SUCCESS"
)


@dataclass(frozen=True)
class UpsertTable:
    """A single-writer table whose commits are identified by increasing step numbers.

    Each step adds one directory and never modifies earlier ones, so steps are atomic and idempotent.
    A step normally writes only its own rows, which readers merge with the latest snapshot. Once the
    accumulated changes are at least as large as the snapshot, they are compacted into a new snapshot;
    if there are only too many change directories, those are compacted into one. Small updates
    therefore avoid rewriting a large table.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = (ORDER_ID,)
    arrival: Sequence[str] = ARRIVAL_ORDER
    sort_by: Sequence[str] = ()
    _created: dict[int, str] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def read(
        self, step: int | None = None, columns: Sequence[str] | None = None
    ) -> DataFrame | None:
        """Read the table as of `step` (default: the latest), or return None before its first merge.

        Pass `columns` to prune all others before merging; key and arrival columns are always included.
        """
        active_dirs = self._folders(step)
        if not active_dirs:
            return None
        dfs = [self.spark.read.parquet(directory) for directory in active_dirs]
        if columns is not None:
            dfs = [
                df.drop(*set(df.columns) - {*columns, *self.keys, *self.arrival})
                for df in dfs
            ]
        return self._combine(*dfs, rescan=True)

    def preview(self, updates_df: DataFrame, step: int) -> DataFrame:
        """Return the table as of `step` with `updates_df` upserted in a single merge, without writing anything."""
        dfs = map(self.spark.read.parquet, self._folders(step))
        return self._combine(*dfs, keep_latest(updates_df, self.keys, self.arrival))

    @contextmanager
    def previews(
        self, updates_df: DataFrame, step: int
    ) -> Iterator[Callable[[int], DataFrame]]:
        """Yield a function that returns the `preview` of `updates_df` up to a given batch number.

        The function is only valid inside the `with` block. Batches are numbered by the first arrival
        column and must follow those stored as of `step`. Each row is tagged once with the batch that
        supersedes it, so each preview is a filter instead of another merge.
        """
        stored_df = self.read(step)
        batch_col = F.col(self.arrival[0])
        dfs = [updates_df] if stored_df is None else [stored_df, updates_df]
        if not all(set(self.keys) <= set(df.columns) for df in dfs):
            yield lambda as_of: self.preview(
                updates_df.filter(batch_col <= as_of), step
            )
            return

        def add_end_batch(duplicates_df: DataFrame) -> DataFrame:
            # Deduplicate by key and batch first, so even a hot key's window has only one row per batch.
            latest_df = keep_latest(
                duplicates_df, [*self.keys, self.arrival[0]], self.arrival
            )
            return latest_df.withColumn(
                "_end",
                F.lead(batch_col).over(
                    Window.partitionBy(*self.keys).orderBy(batch_col)
                ),
            )

        union_df = append_by_name(*dfs)
        repeats = Repeats.find(union_df, self.keys)
        tagged_df = repeats.treat(
            union_df,
            add_end_batch,
            lambda df: df.withColumn("_end", F.lit(None).cast("long")),
        )
        with files.temporary_folder(self.spark, "previews") as temp_dir:
            tagged_df.write.parquet(f"{temp_dir}/rows")
            history_df = self.spark.read.schema(tagged_df.schema).parquet(
                f"{temp_dir}/rows"
            )
            end = F.col("_end")
            yield lambda as_of: history_df.filter(
                (batch_col <= as_of) & (end.isNull() | (end > as_of))
            ).drop("_end")

    def merge(
        self,
        updates_df: DataFrame,
        step: int,
        rewrite: bool = False,
        repeats: Repeats = Repeats(),
    ) -> None:
        """Upsert `updates_df`, aligning columns by name. With `rewrite`, the result is written as a new snapshot.

        If the duplicate keys in `updates_df` are known, pass them as `repeats` to avoid shuffling the other rows.
        """
        if files.exists(self.spark, f"{self.path}/{step:010d}-*/_SUCCESS"):
            return
        active_dirs = self._folders(step)
        kind, dirs_to_compact = (
            ("snapshot", active_dirs) if rewrite else self._next_folder(active_dirs)
        )
        latest_df = repeats.treat(
            nan_to_null(updates_df), lambda df: keep_latest(df, self.keys, self.arrival)
        )
        merged_df = self._combine(
            *map(self.spark.read.parquet, dirs_to_compact), latest_df
        )
        sort_order = [
            F.asc_nulls_last(name) for name in self.sort_by if name in merged_df.columns
        ]
        if sort_order:
            merged_df = merged_df.orderBy(*sort_order)
        output_dir = f"{self.path}/{step:010d}-{kind}"
        writer = merged_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(output_dir, mode="overwrite", compression=files.PARQUET_CODEC)
        self._created[step] = output_dir

    def retire(self, step: int) -> None:
        """Delete the directories written by this instance that are not needed to read `step` or later.

        Directories from earlier runs are never deleted. Use `superseded` to list those that are safe to remove.
        """
        superseded = set(map(files.base_name, self.superseded(step)))
        for created_step, directory in list(self._created.items()):
            if files.base_name(directory) in superseded:
                files.remove_owned_dir(self.spark, self._created.pop(created_step))

    def superseded(self, step: int) -> list[str]:
        """List the committed directories that are not needed to read `step` or later."""
        active_dirs = self._folders(step)
        return [
            commit["folder"]
            for commit in self._finished(step)
            if commit["folder"] not in active_dirs
        ]

    def last_step(self) -> int | None:
        """Return the latest committed step, or None if there are no commits."""
        active_dirs = self._folders(None)
        return (
            int(files.base_name(active_dirs[-1]).partition("-")[0])
            if active_dirs
            else None
        )

    def _folders(self, step: int | None) -> list[str]:
        """List the latest committed snapshot directory as of `step`, followed by its active change directories."""
        active_dirs = []
        for commit in self._finished(step):
            retained_dirs = {
                "snapshot": [],
                "combined": active_dirs[:1],
                "changes": active_dirs,
            }[commit["kind"]]
            active_dirs = [*retained_dirs, commit["folder"]]
        return active_dirs

    def _finished(self, step: int | None) -> list[re.Match]:
        matches = map(
            _COMMITTED_DIR_PATTERN.fullmatch,
            files.glob_paths(self.spark, f"{self.path}/*/_SUCCESS"),
        )
        return [
            match
            for match in matches
            if match and (step is None or int(match["step"]) <= step)
        ]

    def _next_folder(self, active_dirs: list[str]) -> tuple[str, list[str]]:
        """Return the kind of directory to write next and the existing directories to compact into it."""
        sizes = [files.size(self.spark, directory) for directory in active_dirs]
        if not active_dirs or sum(sizes[1:]) >= sizes[0]:
            return "snapshot", active_dirs
        if len(active_dirs) > MAX_CHANGE_DIRS:
            return "combined", active_dirs[1:]
        return "changes", []

    def _combine(
        self, base_df: DataFrame, *change_dfs: DataFrame, rescan: bool = False
    ) -> DataFrame:
        return (
            upsert(
                base_df, append_by_name(*change_dfs), self.keys, self.arrival, rescan
            )
            if change_dfs
            else base_df
        )
