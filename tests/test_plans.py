"""Plan properties: no Python in extraction, one parse per input, pruned scans."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from quire.plans import documents as D
from quire.plans import harvest as H


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["author_rows", "paper_rows", "record_fields", "paper_author_rows", "complete_records"])
def test_documents_parsed_once_without_python(spark, sf001, name):
    df = getattr(D, name)(spark, sf001)
    plan = _plan(df)
    assert len(re.findall(r"parseJson\(", plan)) == 1
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<doc_id:bigint,doc:string>" in plan


@pytest.mark.parametrize("name", ["harvested", "parse_responses", "explode_records"])
def test_pages_parsed_once_where_they_are_read(spark, sf001, name):
    """One strict reader step, an Arrow batch at a time, and no body in any shuffle."""
    plan = _plan(getattr(H, name)(spark, sf001))
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.M)) == 1 and "BatchEvalPython" not in plan
    shuffled = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[([^\n]*)", plan, re.M)
    assert all("body" not in columns for columns in shuffled)


def test_page_decisions_do_not_read_bodies(spark, sf001):
    plan = _plan(H.accepted_pages(spark, sf001))
    scans = re.findall(r"ReadSchema: (struct<[^\n]*)", plan)
    assert scans and all("body" not in s for s in scans)
