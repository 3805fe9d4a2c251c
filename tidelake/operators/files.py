"""Name-based file selection: candidates, base names, new and existing files, last wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import file_basename, is_top_level_csv


def csv_candidates(files: DataFrame, name: str = "member") -> DataFrame:
    """Top-level, lower-case ``.csv`` files that are not dot files."""
    return files.where(is_top_level_csv(name))


def with_basename(files: DataFrame, path: str = "member", out: str = "base") -> DataFrame:
    return files.withColumn(out, file_basename(path))


def zone_names(zone_objects: DataFrame, zone: str) -> DataFrame:
    """Object names stored in one zone (exact zone text); one row per name."""
    return zone_objects.where(F.col("zone") == zone).select("name").distinct()


def new_files(files: DataFrame, existing: DataFrame, on: str = "base", name: str = "name") -> DataFrame:
    """Files whose ``on`` equals no ``existing`` name (anti join; nulls never match)."""
    return files.join(existing, files[on] == existing[name], "left_anti")


def existing_files(files: DataFrame, existing: DataFrame, on: str = "base", name: str = "name") -> DataFrame:
    """Files whose ``on`` equals an ``existing`` name, once each (semi join)."""
    return files.join(existing, files[on] == existing[name], "left_semi")


def latest_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], count_as: str | None = None
) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (compared left to right).

    ``max_by`` keeps one winning row per group in the aggregation buffer, so partial
    aggregation runs before the shuffle and a hot key never gathers its rows in one task.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    aggs = [F.max_by(row, ordering).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_w.{c}").alias(c) for c in others]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def content_digest(content: str | Column = "content") -> Column:
    """Lower-case hex MD5 of the bytes, as stored in zone listings."""
    return F.md5(content)
