"""A plain-Python statement of the harvest rules, for checking the Spark jobs.

It loops over the page log row by row and parses bodies with ElementTree,
so it only suits the small test tables.
"""

from __future__ import annotations

import math
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pyarrow.parquet as pq

_INT = re.compile(r"^[+-]?[0-9]+$")


def load_pages(root: str) -> list[dict]:
    return pq.read_table(f"{root}/api_pages.parquet").to_pylist()


def counted(rows: list[dict]) -> dict[tuple, dict]:
    best: dict[tuple, dict] = {}
    for r in rows:
        if r["status"] != 200:
            continue
        k = (r["crawl_id"], r["keyword"], r["page"])
        if k not in best or r["fetch_id"] < best[k]["fetch_id"]:
            best[k] = r
    return best


def accepted(rows: list[dict]) -> dict[tuple, dict]:
    c = counted(rows)
    by_group: dict[tuple, set] = defaultdict(set)
    for (crawl, kw, page) in c:
        by_group[(crawl, kw)].add(page)
    out = {}
    for (crawl, kw), pages in by_group.items():
        p = 1
        while p in pages:
            out[(crawl, kw, p)] = c[(crawl, kw, p)]
            p += 1
    return out


def parse(body: str | None):
    """(parsed, total, records) for one body."""
    if body is None:
        return False, None, None
    try:
        root = ET.fromstring(body.encode("utf-8"))
    except ET.ParseError:
        return False, None, None
    out = root.find("outputData") if root.tag == "MetaData" else None
    if out is None:
        return False, None, None
    t = out.find("result/total")
    total = None
    if t is not None and t.text is not None and _INT.match(t.text.strip()):
        total = int(t.text.strip())
    return True, total, out.findall("record")


def _text(el) -> str | None:
    s = (el.text or "").strip()
    return s or None


def field(parent, tag: str) -> str | None:
    el = parent.find(tag) if parent is not None else None
    if el is None:
        return ""
    t = _text(el)
    if t is None and el.attrib:
        return ""
    return t


def authors(rec) -> list[str] | None:
    ai = rec.find("articleInfo")
    group = ai.find("author-group") if ai is not None else None
    if group is None:
        return None
    if len(group) == 0 and not (group.text or "").strip():
        return None
    items = group.findall("author")
    if not items:
        return [""]
    if len(items) == 1 and _text(items[0]) is None and not items[0].attrib:
        return []
    return [_text(a) or "" for a in items]


def record_row(rec) -> dict:
    ji, ai = rec.find("journalInfo"), rec.find("articleInfo")
    return {
        "journal_name": field(ji, "journal-name"),
        "publisher_name": field(ji, "publisher-name"),
        "pub_year": field(ji, "pub-year"),
        "article_categories": field(ai, "article-categories"),
        "authors": authors(rec),
    }


def harvest(rows: list[dict]) -> list[dict]:
    out = []
    for (crawl, kw, page), r in accepted(rows).items():
        ok, _, recs = parse(r["body"])
        if not ok:
            continue
        for pos, rec in enumerate(recs):
            row = {"record_id": f"{crawl}/{kw}/{page}/{pos}", "crawl_id": crawl, "keyword": kw,
                   "page": page, "position": pos}
            row.update(record_row(rec))
            out.append(row)
    return out


def totals(rows: list[dict]) -> dict[tuple, int]:
    out = {}
    for (crawl, kw, page), r in counted(rows).items():
        if page == 1:
            ok, total, _ = parse(r["body"])
            if ok and total is not None:
                out[(crawl, kw)] = total
    return out


def plan(rows: list[dict]) -> list[tuple]:
    res = []
    for (crawl, kw), total in totals(rows).items():
        for p in range(2, math.ceil(total / 100) + 1):
            res.append((crawl, kw, p, total))
    return res


def coverage(rows: list[dict]) -> list[tuple]:
    c, a, t = counted(rows), accepted(rows), totals(rows)
    groups: dict[tuple, set] = defaultdict(set)
    for r in rows:
        groups[(r["crawl_id"], r["keyword"])].add(r["page"])
    res = []
    for g, pages in groups.items():
        total = t.get(g)
        planned = max(1, math.ceil(total / 100)) if total is not None else None
        failed = sum(1 for p in pages if (g[0], g[1], p) not in c)
        acc = [k for k in a if k[:2] == g]
        n = 0
        for k in acc:
            ok, _, recs = parse(a[k]["body"])
            n += len(recs) if ok else 0
        res.append((g[0], g[1], total, planned, len(pages), failed, len(acc), n,
                    total is not None and len(acc) == planned))
    return res


def corrupt(rows: list[dict]) -> list[tuple]:
    res = []
    for r in rows:
        if r["status"] != 200:
            continue
        ok, total, _ = parse(r["body"])
        reason = "no_body" if r["body"] is None else "malformed" if not ok else "no_total" if total is None else None
        if reason:
            res.append((r["fetch_id"], r["crawl_id"], r["keyword"], r["page"], reason))
    return res


def resume(rows: list[dict], keywords: list[str]) -> list[tuple]:
    logged = {(r["crawl_id"], r["keyword"], r["page"]) for r in rows}
    groups = {k[:2] for k in logged}
    crawls = {r["crawl_id"] for r in rows}
    c = counted(rows)
    res = set()
    for crawl in crawls:
        for kw in set(keywords):
            if (crawl, kw) not in groups:
                res.add((crawl, kw, 1))
    for (crawl, kw), total in totals(rows).items():
        for p in range(2, math.ceil(total / 100) + 1):
            if (crawl, kw, p) in logged:
                continue
            if any((crawl, kw, q) in logged and (crawl, kw, q) not in c for q in range(1, p)):
                continue
            res.add((crawl, kw, p))
    return sorted(res, key=str)


def lang_items(group, tag: str):
    if group is None:
        return None
    if len(group) == 0 and not (group.text or "").strip():
        return None
    items = group.findall(tag)
    if not items:
        return None
    if len(items) == 1 and _text(items[0]) is None and not items[0].attrib:
        return None
    return [(it.get("lang"), _text(it)) for it in items]


def xml_records(rows: list[dict]) -> list[dict]:
    out = []
    for (crawl, kw, page), r in accepted(rows).items():
        ok, _, recs = parse(r["body"])
        if not ok:
            continue
        for pos, rec in enumerate(recs):
            ai = rec.find("articleInfo")
            row = {"record_id": f"{crawl}/{kw}/{page}/{pos}"}
            row.update(record_row(rec))
            row["titles"] = lang_items(ai.find("title-group") if ai is not None else None, "article-title")
            row["abstracts"] = lang_items(ai.find("abstract-group") if ai is not None else None, "abstract")
            out.append(row)
    return out


_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def split_author(raw: str) -> tuple[str, str | None]:
    name = raw.split("(", 1)[0].strip(_WS)
    o, c = raw.find("("), raw.find(")")
    if o < 0 or c < 0:
        return name, None
    return name, raw[o + 1:c].strip(_WS) if c > o else ""


def page_author_rows(rows: list[dict]) -> list[tuple]:
    out = []
    for r in harvest(rows):
        if r["article_categories"] is None or r["authors"] is None:
            continue
        for pos, raw in enumerate(r["authors"]):
            name, aff = split_author(raw)
            vals = (r["journal_name"], r["publisher_name"], r["pub_year"], r["article_categories"], name, aff)
            if any(v is None for v in vals):
                continue
            out.append((r["record_id"], pos, *vals))
    return out
