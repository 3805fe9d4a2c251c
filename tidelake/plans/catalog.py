"""Catalog jobs: search, rank, top-n and paged results of a dataset catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import page_numbers as page_list
from ..operators.catalog import (
    PAGE_SIZE,
    concat_pages,
    result_pages,
    search_catalog as search,
    sort_catalog as rank_all,
    take_top,
    top_matches,
)
from ..session import read_table


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_entries")


def search_catalog(spark: SparkSession, tables_dir: str, term: str = "widget") -> DataFrame:
    """Entries whose title contains ``term``, ignoring case."""
    return search(_catalog(spark, tables_dir), term).select("ref", "title")


def sort_catalog(spark: SparkSession, tables_dir: str, sort_by: str = "votes") -> DataFrame:
    """The whole catalog ranked by ``sort_by`` descending, nulls last, ties by ref."""
    return rank_all(_catalog(spark, tables_dir).select("ref", sort_by), sort_by)


def top_catalog_matches(
    spark: SparkSession, tables_dir: str, term: str = "widget", sort_by: str = "votes", n: int = 45
) -> DataFrame:
    """The first ``n`` matches of a search in catalog order."""
    cat = _catalog(spark, tables_dir).select("ref", "title", sort_by)
    return top_matches(cat, term, sort_by, n).select("rank", "ref", "title", sort_by)


def search_result_pages(catalog: DataFrame, term: str, sort_by: str, n: int) -> DataFrame:
    """The pages a request for ``n`` items reads from a search answering in rank order.

    Only the pages 1..ceil(n / 20) are produced (a top-k of that many items), then the
    list is cut to ``n`` items.
    """
    pages = max(0, -(-int(n) // PAGE_SIZE)) if n is not None else None
    served = take_top(search(catalog, term), sort_by, pages * PAGE_SIZE if pages else 0)
    return result_pages(served, n).select("page", "pos", "ref")


def catalog_result_pages(
    spark: SparkSession, tables_dir: str, term: str = "widget", sort_by: str = "votes", n: int = 45
) -> DataFrame:
    """Page, position and ref of each item a paged search for ``n`` items keeps."""
    return search_result_pages(_catalog(spark, tables_dir).select("ref", "title", sort_by), term, sort_by, n)


def concat_result_pages(
    spark: SparkSession,
    tables_dir: str,
    terms: tuple[str, ...] = ("movies", "film"),
    sort_by: str = "votes",
    n: int = 45,
) -> DataFrame:
    """The result pages of several searches, concatenated in order, duplicates kept."""
    cat = _catalog(spark, tables_dir).select("ref", "title", sort_by)
    return concat_pages([(t, search_result_pages(cat, t, sort_by, n)) for t in terms])


def page_numbers(spark: SparkSession, tables_dir: str, count_column: str = "votes") -> DataFrame:
    """For each entry, the page numbers a request for ``count_column`` items reads."""
    return _catalog(spark, tables_dir).select("ref", page_list(count_column).alias("pages"))
