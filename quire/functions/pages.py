"""Column functions for search-result pages and the records on them.

A body of a successful response looks like ``<MetaData><inputData/><outputData>
<result><total>N</total></result><record/>...</outputData></MetaData>``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions import markup
from quire.functions.markup import PageReader, elements
from quire.functions.text import ustrip

# executors get the readers with each task, so the package need not be installed there
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORDS = "array<struct<article_id:string,doc:string>>"
PAGE = f"usable boolean, total string, records {RECORDS}"

#: Pages and documents that are Python objects at one time; a batch of Spark's may hold many more.
PAGES_AT_ONCE, DOCUMENTS_AT_ONCE = 8, 200


def _arrow(schema: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(T._parse_datatype_string(schema))


def read_pages(bodies: pa.Array, whole: bool, kind: pa.DataType) -> pa.Array:
    """Each of ``bodies`` as a struct of type ``kind``, see :func:`parse_page`; a few pages are Python objects at a time."""
    found = []
    for at in range(0, max(len(bodies), 1), PAGES_AT_ONCE):
        pages = [PageReader(body, whole) for body in bodies[at : at + PAGES_AT_ONCE].to_pylist()]
        columns = (
            [page.usable for page in pages], [page.total for page in pages],
            [[{"article_id": a, "doc": d} for a, d in page.records] for page in pages],
        )
        found.append(pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind)))
    return pa.concat_arrays(found)


def parse_page(body: Column, whole: bool = True) -> Column:
    """Read a page into ``struct<usable, total, records>``; each record has its article id and document.

    A page that is not well-formed, or lacks the service's root or output element,
    is not usable and has no records.  With ``whole=False``, documents are left NULL.
    """
    kind = _arrow(PAGE)

    @F.arrow_udf(PAGE)
    def read(bodies: pa.Array) -> pa.Array:
        return read_pages(bodies, whole, kind)

    # filters on the result must not make Spark read the page once more
    return read.asNondeterministic()(body)


def element_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row (id, path, value) for each element of the documents in ``batches`` (id, doc), in many small batches."""
    names = ["id", "path", "value"]
    for batch in batches:
        for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            some = batch.slice(at, DOCUMENTS_AT_ONCE).to_pydict()
            rows = [(i, p, v) for i, doc in zip(some["id"], some["doc"]) if doc is not None for p, v in elements(doc)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], names)


def record_elements(docs: DataFrame) -> DataFrame:
    """Every element and attribute of the record documents in ``docs`` (id, doc): the columns ``id, path, value``."""
    return docs.select("id", "doc").mapInArrow(element_rows, "id string, path string, value string")


def integer_text(s: Column) -> Column:
    """An optionally signed decimal integer in ``s`` (stripped), else NULL."""
    t = ustrip(s)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
