"""Merge-on-read Parquet tables with exactly-once appends, upserts and deletes."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from operator import or_
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, substring_index

from beatbook.functions.amounts import zero_if_null
from beatbook.functions.times import trunc_to_month
from beatbook.operators.skew import join_on, sparse_join
from beatbook.schema import to_ddl
from beatbook.sources.storage import create_file, list_names, size_in_bytes

_SNAPSHOT, _CHANGE = "snapshot", "change"
_CREATED = "created_"

# Compact only when the change commits reach both this count and this fraction of the snapshot size.
# This limits write amplification to a few rewrites per byte.
COMPACT_AFTER_CHANGES = 16
COMPACT_AFTER_SHARE = 0.25

# Maximum number of range predicates used to cover the keys of a lookup, so Parquet can skip pages.
KEY_RANGES = 32


class _Commit(NamedTuple):
    number: str
    kind: str
    attempt: str
    label: str

    def __str__(self) -> str:
        return "-".join(self)


@dataclass(frozen=True)
class StoredTable:
    """A table stored as a directory of commits. Reads merge the latest snapshot with later changes by `key`.

    Each write has a label, goes to a new directory, and becomes visible only once its marker is in `_commits`.
    Writes are therefore atomic and idempotent: partial writes are never read, and reusing a label is a no-op.
    If `date_column` is set, rows are partitioned by month and sorted by date. If `range_column` (an integer
    key column) is set, rows are also sorted by it. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    date_column: str | None = None
    range_column: str | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._commits())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self._commits())

    def change_labels(self) -> list[str]:
        """Return the labels of the committed upserts, oldest first."""
        return [commit.label for commit in self._commits() if commit.kind == _CHANGE]

    def read(
        self,
        before: str | None = None,
        on_dates_of: DataFrame | None = None,
        keys_of: DataFrame | None = None,
        skip_created: bool = False,
    ) -> DataFrame:
        """Read the current table, or the version preceding the commit whose label is given in `before`.

        `on_dates_of` restricts the read to the dates in that DataFrame's date column, and `keys_of` to that
        DataFrame's keys. Rows are filtered before they are merged with later changes.
        `skip_created` skips the initial load from `create`, unless it has been compacted into a later snapshot.
        """
        base_commits, change_commits = self._live(before, skip_created)
        rows, changes_df = self._scan(base_commits + change_commits), self._scan(
            change_commits
        )
        if base_commits and self.date_column and on_dates_of is not None:
            date_filter = self._on_dates(on_dates_of)
            rows = rows.filter(date_filter)
            if self.key and change_commits:
                # Unless the date is part of the key, a change may have moved a row to any other date.
                changes_df = changes_df.filter(
                    date_filter if self.date_column in self.key else self._near(rows)
                )
        if base_commits and keys_of is not None:
            key_filter = self._near(keys_of)
            keys_df = keys_of.select(*self.key)
            rows, changes_df = (
                join_on(df.filter(key_filter), keys_df, self.key, "left_semi")
                for df in (rows, changes_df)
            )
        if self.key and change_commits:
            commit_number = substring_index("commit", "-", 1).cast("bigint")
            latest_commits_df = changes_df.groupBy(*self.key).agg(
                F.max(commit_number).alias("latest")
            )
            # A key lookup already leaves few rows. Otherwise, shuffle only the rows that may have changed.
            join_fn = sparse_join if keys_of is None else join_on
            rows = join_fn(rows, latest_commits_df, self.key, "left").filter(
                commit_number >= zero_if_null("latest")
            )
        return rows.filter(~col("deleted")).select(*self.columns)

    def written(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by the commit with this label."""
        rows = self._scan(
            [commit for commit in self._commits() if commit.label == label]
        )
        return rows.filter(~col("deleted")).select(*self.columns)

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot. Do nothing if the table already has commits."""
        if not self.exists():
            self.replace(rows, f"{_CREATED}{uuid4().hex}")

    def replace(self, rows: DataFrame, label: str) -> None:
        """Replace the table's contents by committing `rows` as a new snapshot."""
        self._commit(self._marked(rows, deleted=False), _SNAPSHOT, label)

    def upsert(
        self, rows: DataFrame, label: str, delete: DataFrame | None = None
    ) -> None:
        """Upsert `rows` by key and delete the keys in `delete`. A key present in both is upserted."""
        changes_df = self._marked(rows, deleted=False)
        if delete is not None:
            null_columns = {
                name: lit(None) for name in self.columns if name not in self.key
            }
            changes_df = changes_df.union(
                self._marked(delete.withColumns(null_columns), deleted=True)
            )
        self._commit(changes_df, _CHANGE, label)

    def append(self, rows: DataFrame, label: str) -> None:
        """Append rows to a table that has no key."""
        self.upsert(rows, label)

    def append_unseen(self, rows: DataFrame, label: str) -> None:
        """Deduplicate `rows` and append those not already stored. Only the dates in `rows` are scanned."""
        column_names = list(self.columns)
        distinct_df = rows.select(*column_names).distinct()
        # The stored table is the large side; a semi join makes it the streamed side, not the build side.
        existing_df = join_on(
            self.read(before=label, on_dates_of=rows),
            distinct_df,
            column_names,
            "left_semi",
        )
        self.append(join_on(distinct_df, existing_df, column_names, "left_anti"), label)

    def compact(self, force: bool = False) -> None:
        """Merge changes into a new snapshot if forced or the thresholds are met. Older commit data may then be expired."""
        base_commits, change_commits = self._live()
        has_enough_changes = len(change_commits) >= COMPACT_AFTER_CHANGES
        if force or (
            has_enough_changes
            and self._bytes(change_commits)
            >= COMPACT_AFTER_SHARE * self._bytes(base_commits)
        ):
            self.replace(self.read(), f"compacted_{uuid4().hex}")

    def _live(
        self, before: str | None = None, skip_created: bool = False
    ) -> tuple[list[_Commit], list[_Commit]]:
        """Return the base commit, if any (the latest snapshot, or else the first commit), and the changes after it."""
        commits = list(
            takewhile(lambda commit: commit.label != before, self._commits())
        )
        if (
            skip_created
            and commits
            and commits[0].kind == _SNAPSHOT
            and commits[0].label.startswith(_CREATED)
        ):
            commits = commits[1:]
        base_index = max(
            (i for i, commit in enumerate(commits) if commit.kind == _SNAPSHOT),
            default=0,
        )
        return commits[base_index : base_index + 1], commits[base_index + 1 :]

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/commit={commit}"

    def _bytes(self, commits: Sequence[_Commit]) -> int:
        return sum(
            size_in_bytes(self.spark, self._folder(commit)) for commit in commits
        )

    def _commits(self) -> list[_Commit]:
        return [
            _Commit(*name.split("-", 3))
            for name in list_names(self.spark, f"{self.path}/_commits")
        ]

    def _marked(self, rows: DataFrame, deleted: bool) -> DataFrame:
        cast_exprs = (
            f"cast({name} as {dtype}) as {name}" for name, dtype in self.columns.items()
        )
        return rows.selectExpr(*cast_exprs, f"{deleted} as deleted")

    def _commit(self, rows: DataFrame, kind: str, label: str) -> None:
        if not re.fullmatch(r"[\w.-]+", label, re.ASCII):
            raise ValueError(
                f"a label has only letters, digits, '_', '.' and '-': {label!r}"
            )
        existing_commits = self._commits()
        if any(commit.label == label for commit in existing_commits):
            return
        commit = _Commit(f"{len(existing_commits):010d}", kind, uuid4().hex[:8], label)
        sort_columns = [self.range_column] if self.range_column else []
        if self.date_column:
            date = col(self.date_column).cast("date")
            output_df = rows.withColumns(
                {"month": trunc_to_month(date), "filed_on": date}
            )
            # A batch spans few dates. A snapshot spans all of them, so clustering by date is worth a shuffle.
            output_df = (
                output_df.hint("rebalance", "filed_on")
                if kind == _SNAPSHOT
                else output_df
            )
            writer = output_df.sortWithinPartitions(
                "month", "filed_on", *sort_columns
            ).write.partitionBy("month")
        else:
            writer = (
                rows.sortWithinPartitions(*sort_columns) if sort_columns else rows
            ).write
        writer.parquet(self._folder(commit))
        create_file(self.spark, f"{self.path}/_commits/{commit}")

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = {**self.columns, "deleted": "boolean", "commit": "string"}
        schema |= {"filed_on": "date", "month": "date"} if self.date_column else {}
        if not commits:
            return (
                self.spark.range(0)
                .selectExpr(
                    *(f"null::{dtype} {name}" for name, dtype in schema.items())
                )
                .limit(0)
            )
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*map(self._folder, commits))

    def _near(self, lookup_df: DataFrame) -> Column:
        """Build a compact pushdown predicate that matches a superset of the keys in `lookup_df`."""
        if self.date_column in self.key:
            return self._on_dates(lookup_df)
        if not self.range_column:
            return lit(True)
        key = col(self.range_column)
        min_key, max_key = lookup_df.agg(
            zero_if_null(F.min(key)), zero_if_null(F.max(key))
        ).first()
        bucket = floor(
            (key.cast("double") - float(min_key))
            / ((max_key - min_key + 1) / KEY_RANGES)
        )
        ranges = lookup_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        conditions = (
            key.isNull() if lower is None else key.between(lower, upper)
            for _, lower, upper in ranges
        )
        return reduce(or_, conditions, lit(False))

    def _on_dates(self, lookup_df: DataFrame) -> Column:
        # Safe to collect: there is at most one value per calendar day.
        dates = [
            row[0]
            for row in lookup_df.select(col(self.date_column).cast("date"))
            .distinct()
            .collect()
        ]
        conditions = ["month is null" if None in dates else "false"]
        if non_null_dates := sorted(filter(None, dates)):
            days = ", ".join(f"date'{day}'" for day in non_null_dates)
            months = ", ".join(
                sorted({f"date'{day.replace(day=1)}'" for day in non_null_dates})
            )
            conditions.append(f"month in ({months}) and filed_on in ({days})")
        return expr(" or ".join(conditions))
