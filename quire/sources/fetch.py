"""Fetching search pages for a table of requests.

``fetch_pages`` sends each request row's URL through a *transport* inside
``mapInPandas`` tasks: the request table is spread over ``partitions``
partitions, which bounds how many requests run at once (each task sends its
requests one after another).  Every request gives one output row with its
status, body and error text; a transport error becomes a row with a NULL
status instead of failing the job.  The URL, which carries the API key, is
not part of the output and is scrubbed from error text.

Task retries can repeat requests, so a transport should be safe to call
twice for the same URL.  Transports are created on the executors from a
picklable factory.
"""

from __future__ import annotations

import os
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Response = tuple[int | None, str | None, str | None]
Transport = Callable[[str], Response]


@dataclass(frozen=True)
class HttpTransport:
    """Plain HTTP GET with a timeout; non-2xx statuses are returned, not raised."""

    timeout: float = 30.0

    def __call__(self, url: str) -> Response:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            return err.code, body, None
        except (urllib.error.URLError, OSError) as err:
            return None, None, type(err).__name__ + ": " + str(getattr(err, "reason", err))


@dataclass(frozen=True)
class SavedPagesTransport:
    """Answers requests from saved pages instead of the network.

    A page for keyword ``k`` and page ``p`` is the text under
    ``<root>/kw=<hex of UTF-8 k>/page=<p>/``; a missing page answers 404.
    The layout is what ``DataFrame.write.partitionBy("kw", "page").text``
    produces, so saved pages can be written by a Spark job.  ``root`` may
    be any URI ``pyarrow.fs`` can open (a local or shared path, HDFS, an
    object store), so executors on other machines can read it.
    """

    root: str

    def __call__(self, url: str) -> Response:
        from pyarrow import fs as pafs

        q = urllib.parse.parse_qs(urllib.parse.urlsplit(url).query, keep_blank_values=True)
        keyword = q.get("title", [""])[0]
        page = q.get("page", ["1"])[0]
        filesystem, base = pafs.FileSystem.from_uri(self.root if "://" in self.root else os.path.abspath(self.root))
        folder = f"{base.rstrip('/')}/kw={keyword.encode('utf-8').hex().upper()}/page={page}"
        if filesystem.get_file_info(folder).type != pafs.FileType.Directory:
            return 404, None, None
        parts = sorted(
            i.path for i in filesystem.get_file_info(pafs.FileSelector(folder))
            if i.type == pafs.FileType.File and not i.base_name.startswith((".", "_"))
        )
        text = ""
        for part in parts:
            with filesystem.open_input_stream(part) as fh:
                text += fh.read().decode("utf-8")
        return 200, text.rstrip("\n"), None


FETCH_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
]


def fetch_pages(
    requests: DataFrame,
    transport_factory: Callable[[], Transport],
    partitions: int = 8,
    url_col: str = "url",
) -> DataFrame:
    """One row per request: its columns except the URL, plus ``status, body, error``.

    This module is shipped to the executors by value, so the transports
    here work without the package being installed on them.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    keep = [f for f in requests.schema.fields if f.name != url_col]
    schema = T.StructType(keep + FETCH_FIELDS)
    names = [f.name for f in keep]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            out = []
            for url in pdf[url_col]:
                if not isinstance(url, str) or not url:
                    out.append((None, None, "no request URL"))
                    continue
                try:
                    status, body, error = transport(url)
                except Exception as err:
                    status, body, error = None, None, type(err).__name__ + ": " + str(err)
                if error and url:
                    error = error.replace(url, "<request>")
                out.append((status, body, error))
            res = pdf[names].copy()
            res["status"] = pd.array([s for s, _, _ in out], dtype="Int32")
            res["body"] = [b for _, b, _ in out]
            res["error"] = [e for _, _, e in out]
            yield res

    return requests.repartition(partitions).mapInPandas(run, schema)
