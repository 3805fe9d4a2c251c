"""Read a remote list page by page, without knowing how many pages it has."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

#: Reads one page, numbered from 1: its entries in order, each with the values of the schema's columns.
PageReader = Callable[[int], Sequence[tuple]]


def read_pages(spark: SparkSession, read_page: PageReader, schema: str, page_size: int = 20, readers: int = 8) -> DataFrame:
    """All entries of a paged list: ``page``, ``pos`` (both from 1) and the columns of ``schema``.

    Each of ``readers`` tasks asks for every ``readers``-th page until one is short, which only the
    last page and those after it are. So the list's end needs no request of its own kind, and the
    service never has more than ``readers`` calls at once. An error of ``read_page`` fails the
    query once Spark's retries of the task are used up. Every evaluation reads the list again.
    """
    columns = StructType.fromDDL("page int, pos int, " + schema)

    class Reader(DataSourceReader):
        def partitions(self):
            return [InputPartition(first) for first in range(1, readers + 1)]

        def read(self, partition):
            page, entries = partition.value, [None] * page_size
            while len(entries) == page_size:
                entries = list(read_page(page))
                if len(entries) > page_size:
                    raise ValueError(f"page {page} has {len(entries)} entries, more than {page_size}")
                for pos, entry in enumerate(entries, 1):
                    yield page, pos, *entry
                page += readers

    class PagedList(DataSource):
        @classmethod
        def name(cls):
            return "paged_list"

        def schema(self):
            return columns

        def reader(self, schema):
            return Reader()

    spark.dataSource.register(PagedList)
    return spark.read.format("paged_list").load()
