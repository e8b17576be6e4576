"""Offset-paged provider APIs as a Spark data source.

Each provider serves its records in pages: request ``page`` asks for
``page_size`` records at ``offset = page * page_size``. The reader splits the
page range into input partitions of ``pages_per_partition`` pages, so pages are
fetched on the executors in parallel, one row per fetch:
``source, page, fetched_at, status, body``. Failed fetches are retried; after
the last retry the row keeps the HTTP status and a null body
(``on_error="skip"``) or the job fails (``on_error="fail"``). Land the rows
(for example with :func:`land_pages`) before parsing them: a retried task
fetches again.

How many pages a crawl covers is for the caller to say. A partition stops after
a page without records, since the pages behind it are empty as well; a provider
that starts again from its first page is crawled anew by the next job.

The URL template may use ``{page}``, ``{offset}`` and ``{limit}``; ``file://``
URLs work too.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
import urllib.error
import urllib.request
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = "source string, page int, fetched_at timestamp, status int, body string"


@dataclass
class PageRange(InputPartition):
    start: int
    end: int


def fetch(url: str, timeout: float, retries: int, backoff: float) -> tuple[int, str | None]:
    """Fetch one page: ``(status, body)``; the body is None after failures."""
    status = 0
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return getattr(response, "status", None) or 200, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            status = err.code
        except (urllib.error.URLError, http.client.HTTPException, OSError):
            status = 0
        if attempt < retries:
            time.sleep(backoff * (2 ** attempt))
    return status, None


def has_ended(body: str | None) -> bool:
    """Whether a page says that the data has ended: its record list is empty."""
    try:
        page = json.loads(body or "")
    except ValueError:
        return False
    return isinstance(page, dict) and [] in (page.get("results"), page.get("items"))


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.source = options.get("source", "")
        self.url = options["url"]
        self.page_size = int(options.get("page_size", "300"))
        self.first_page = int(options.get("first_page", "0"))
        self.max_pages = int(options["max_pages"])
        self.per_partition = max(1, int(options.get("pages_per_partition", "8")))
        self.timeout = float(options.get("timeout", "30"))
        self.retries = int(options.get("retries", "3"))
        self.backoff = float(options.get("backoff", "1"))
        self.on_error = options.get("on_error", "skip")

    def partitions(self):
        end = self.first_page + self.max_pages
        return [PageRange(p, min(p + self.per_partition, end)) for p in range(self.first_page, end, self.per_partition)]

    def read(self, partition: PageRange):
        for page in range(partition.start, partition.end):
            url = self.url.format(page=page, offset=page * self.page_size, limit=self.page_size)
            status, body = fetch(url, self.timeout, self.retries, self.backoff)
            if body is None and self.on_error == "fail":
                raise RuntimeError(f"fetching page {page} of {self.source} failed with status {status}")
            yield (self.source, page, dt.datetime.now(dt.timezone.utc), status, body)
            if has_ended(body):
                break


class PagedApiStreamReader(DataSourceStreamReader):
    """The page range as a stream: the offset is the next page to fetch. A
    micro-batch fetches every page not fetched yet up to the end of the
    crawl range, spread over input partitions like the batch reader. The
    checkpoint keeps the offset, so a harvest restarted with a longer range
    continues with the next page and never fetches a page twice."""

    def __init__(self, options: dict[str, str]):
        self.pages = PagedApiReader(options)

    def initialOffset(self) -> dict:
        return {"page": self.pages.first_page}

    def latestOffset(self) -> dict:
        return {"page": self.pages.first_page + self.pages.max_pages}

    def partitions(self, start: dict, end: dict):
        step = self.pages.per_partition
        return [PageRange(p, min(p + step, end["page"])) for p in range(start["page"], end["page"], step)]

    def read(self, partition: PageRange):
        return self.pages.read(partition)


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api")`` (or ``readStream``) with options
    ``url``, ``source``, ``page_size``, ``first_page``, ``max_pages``,
    ``pages_per_partition``, ``timeout``, ``retries``, ``backoff`` and
    ``on_error``."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> PagedApiReader:
        return PagedApiReader(self.options)

    def streamReader(self, schema) -> PagedApiStreamReader:
        return PagedApiStreamReader(self.options)


def read_pages(spark: SparkSession, source: str, url: str, max_pages: int, page_size: int = 300,
               first_page: int = 0, pages_per_partition: int = 8, timeout: float = 30, retries: int = 3,
               on_error: str = "skip") -> DataFrame:
    """Fetch ``max_pages`` pages of one provider, spread over the executors."""
    spark.dataSource.register(PagedApiDataSource)
    return (spark.read.format("paged_api")
            .option("source", source).option("url", url).option("page_size", str(page_size))
            .option("max_pages", str(max_pages)).option("first_page", str(first_page))
            .option("pages_per_partition", str(pages_per_partition)).option("timeout", str(timeout))
            .option("retries", str(retries)).option("on_error", on_error)
            .load())


def stream_pages(spark: SparkSession, source: str, url: str, max_pages: int, page_size: int = 300,
                 pages_per_partition: int = 8, retries: int = 3, on_error: str = "skip") -> DataFrame:
    """The same pages as a stream whose offset is the next page; land it with
    a checkpointed file sink so a restart continues where it stopped."""
    spark.dataSource.register(PagedApiDataSource)
    return (spark.readStream.format("paged_api")
            .option("source", source).option("url", url).option("page_size", str(page_size))
            .option("max_pages", str(max_pages))
            .option("pages_per_partition", str(pages_per_partition)).option("retries", str(retries))
            .option("on_error", on_error)
            .load())


def land_pages(pages: DataFrame, path: str) -> None:
    """Append fetched pages to the landed ``api_pages`` table at ``path``."""
    pages.write.mode("append").parquet(path)
