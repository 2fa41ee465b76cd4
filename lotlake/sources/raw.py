"""The raw zone: a folder with one uncleaned Parquet table per feed, `<name>.parquet`."""

import re
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ingestion date column: the day on which a raw row landed in the lake.
LANDED_ON = "landed_on"


class Period(NamedTuple):
    """An inclusive range of landing dates, with its row count at the time it was created.

    Used as a batch name, it lets later runs find the dates already loaded and detect late rows.
    """

    first: date
    last: date
    rows: int

    @property
    def name(self) -> str:
        return f"landed.{self.first}.{self.last}.{self.rows}"

    def covers(self, day: date) -> bool:
        return self.first <= day <= self.last


class Landings:
    """A raw table and its landing dates (`days`), found by scanning only `LANDED_ON`."""

    def __init__(self, raw_df: DataFrame) -> None:
        self._raw = raw_df
        self._counts = dict(raw_df.groupBy(LANDED_ON).count().collect())
        self.days = sorted(self._counts)

    def period(self, days: Sequence[date]) -> Period:
        """Return the period spanning `days`, or one that sorts first if `days` is empty."""
        first = min(days, default=date.min)
        last = max(days, default=date.min)
        row_count = sum(
            count for day, count in self._counts.items() if first <= day <= last
        )
        return Period(first, last, row_count)

    def split(self, days: Sequence[date], max_periods: int) -> list[Period]:
        """Split sorted `days` evenly into up to `max_periods` periods, returning at least one."""
        bounds = pairwise(
            len(days) * index // max_periods for index in range(max_periods + 1)
        )
        chunks = [days[start:stop] for start, stop in bounds if start < stop]
        return [self.period(chunk) for chunk in chunks or [days]]

    def is_unchanged(self, period: Period) -> bool:
        """Return whether the period's recorded row count still matches the raw table."""
        return self.period([period.first, period.last]) == period

    def days_outside(self, periods: Sequence[Period]) -> list[date]:
        return [
            day
            for day in self.days
            if not any(period.covers(day) for period in periods)
        ]

    def rows(self, period: Period) -> DataFrame:
        bounds = (
            F.lit(day.isoformat()).cast("date") for day in (period.first, period.last)
        )
        return self._raw.filter(F.col(LANDED_ON).between(*bounds))


def parse_batch_periods(batch_names: Iterable[str]) -> list[Period]:
    """Parse periods from batch names, skipping names that don't match the format."""
    matches = (
        re.fullmatch(r"landed\.([\d-]+)\.([\d-]+)\.(\d+)", name) for name in batch_names
    )
    return [
        Period(
            date.fromisoformat(match[1]), date.fromisoformat(match[2]), int(match[3])
        )
        for match in filter(None, matches)
    ]


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table from a single Parquet file or a folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_feed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with only its source columns, dropping the landing date."""
    return read_raw(spark, data_dir, table).drop(LANDED_ON)


def split_by_landing(raw_df: DataFrame, max_periods: int) -> dict[str, DataFrame]:
    """Split rows by landing date into up to `max_periods` DataFrames, keyed by period name."""
    landings = Landings(raw_df)
    return {
        period.name: landings.rows(period)
        for period in landings.split(landings.days, max_periods)
    }
