"""Parallel scan of a paginated JSON endpoint into a page table.

``spark.read.format("shop_api")`` fetches inclusive page ranges of one or
more endpoints (option ``ranges``: JSON ``{"orders": [1, 60], ...}``, or
``endpoint``, ``start_page`` and ``end_page`` for one). The driver only
plans page ranges; each input partition fetches
its pages on an executor and yields page rows
(``endpoint, page, status, body, error, _load_id, fetched_at``). The number
of partitions caps the concurrency against the API.

A fetch that fails (HTTP error, timeout) yields status ``failed`` with the
error text instead of stopping the scan. A 200 response whose body is blank,
``[]`` or ``null`` is ``empty``; any other body is ``ok`` and kept as text
for the decoding steps, which decide whether it is a usable JSON array.

Besides ``http(s)://`` base URLs, a ``file://`` folder serves pages from
files ``<folder>/<endpoint>/<page>.json`` (a missing file is an empty
page), so a fetch can be replayed without a network.

``spark.readStream.format("shop_api")`` follows one endpoint whose list only
grows. Its offsets are page numbers with the records seen on that page, so a
batch starts at the first page that was not full at the last look.

This module only imports the standard library and PySpark, and is pickled
by value, so executors need no copy of the package.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import sys
import urllib.error
import urllib.parse
import urllib.request

from pyspark import cloudpickle
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)

PAGE_TABLE_DDL = ("endpoint string, page int, status string, body string, error string, "
                  "_load_id bigint, fetched_at timestamp")


class PageRange(InputPartition):
    """Pages ``first`` to ``last`` (inclusive) of one endpoint."""

    def __init__(self, endpoint: str, first: int, last: int):
        self.endpoint = endpoint
        self.first = first
        self.last = last


def fetch_page(base_url: str, path: str, endpoint: str, page: int, page_size: int,
               timeout: float) -> tuple[str, str | None, str | None]:
    """Fetch one page: ``(status, body, error)``."""
    try:
        if base_url.startswith("file://"):
            folder = urllib.parse.urlparse(base_url).path
            name = os.path.join(folder, endpoint, f"{page}.json")
            if not os.path.exists(name):
                return "empty", None, None
            with open(name, encoding="utf-8") as fh:
                body = fh.read()
        else:
            query = urllib.parse.urlencode({"page": page, "per_page": page_size})
            with urllib.request.urlopen(f"{base_url.rstrip('/')}{path}?{query}",
                                        timeout=timeout) as resp:
                body = resp.read().decode("utf-8")
    except urllib.error.HTTPError as exc:
        return "failed", None, f"HTTP {exc.code} {exc.reason}"
    except Exception as exc:  # any transport error is a failed page, not a failed scan
        return "failed", None, f"{type(exc).__name__}: {exc}"
    if body.strip() in ("", "[]", "null"):
        return "empty", body, None
    return "ok", body, None


class ShopApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.base_url = options["base_url"]
        if "ranges" in options:
            self.ranges = {ep: (int(a), int(b))
                           for ep, (a, b) in json.loads(options["ranges"]).items()}
        else:
            self.ranges = {options["endpoint"]: (int(options.get("start_page", "1")),
                                                 int(options["end_page"]))}
        self.paths = json.loads(options.get("paths", "{}"))
        self.page_size = int(options.get("page_size", "100"))
        self.timeout = float(options.get("timeout", "10"))
        self.per_partition = int(options.get("pages_per_partition", "4"))
        self.load_id = int(options["load_id"])

    def partitions(self):
        step = max(1, self.per_partition)
        return [PageRange(ep, p, min(p + step - 1, last))
                for ep, (first, last) in sorted(self.ranges.items())
                for p in range(first, last + 1, step)]

    def read(self, partition: PageRange):
        ep = partition.endpoint
        path = self.paths.get(ep, "/" + ep)
        for page in range(partition.first, partition.last + 1):
            status, body, error = fetch_page(self.base_url, path, ep, page, self.page_size,
                                             self.timeout)
            fetched = _dt.datetime.now(_dt.timezone.utc)
            yield (ep, page, status, body, error, self.load_id, fetched)


class ShopApiStreamReader(DataSourceStreamReader):
    """Pages of one endpoint from where the last batch ended.

    An offset ``{"page": 12, "records": 37}`` says that the list ended on page
    12 with 37 records. ``start_page`` names the first page that may be looked at;
    a caller that keeps its progress passes it, and pages before it are never fetched.
    """

    def __init__(self, options: dict[str, str]):
        self.start = int(options.get("start_page", "1"))
        endpoint = options["endpoint"]
        self.pages = ShopApiReader({**options, "ranges": json.dumps({endpoint: [1, 0]})})
        self.endpoint = endpoint

    def _records(self, page: int) -> int:
        """How many records a page has now; a page that can't be fetched stops the batch."""
        r = self.pages
        status, body, error = fetch_page(r.base_url, r.paths.get(self.endpoint, "/" + self.endpoint),
                                         self.endpoint, page, r.page_size, r.timeout)
        if status == "failed":
            raise RuntimeError(f"{self.endpoint}, page {page}: {error}")
        return len(json.loads(body)) if status == "ok" else 0

    def initialOffset(self) -> dict:
        return {"page": self.start - 1, "records": self.pages.page_size}

    def latestOffset(self) -> dict:
        """The end of the list: steps double until a page is empty, then the gap is halved."""
        low, step, counts = self.start - 1, 1, {self.start - 1: self.pages.page_size}
        while self._count(counts, low + step):
            low, step = low + step, step * 2
        high = low + step
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self._count(counts, middle) else (low, middle)
        return {"page": low, "records": counts[low]}

    def _count(self, counts: dict[int, int], page: int) -> int:
        if page not in counts:
            counts[page] = self._records(page)
        return counts[page]

    def partitions(self, start: dict, end: dict):
        first = start["page"] + (start["records"] >= self.pages.page_size)
        self.pages.ranges = {self.endpoint: (first, end["page"])}
        return self.pages.partitions()

    def read(self, partition: PageRange):
        return self.pages.read(partition)


class ShopApiDataSource(DataSource):
    """``format("shop_api")``: pages of one endpoint of a paginated JSON API."""

    @classmethod
    def name(cls) -> str:
        return "shop_api"

    def schema(self) -> str:
        return PAGE_TABLE_DDL

    def reader(self, schema):
        return ShopApiReader(self.options)

    def streamReader(self, schema):
        return ShopApiStreamReader(self.options)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
