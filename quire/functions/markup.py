"""Reading XML pages and whole records.

Spark's own XML functions read the elements that a schema declares and stop
where the first element ends.  Harvested pages must be well-formed to their
last character, and their records are kept whole, also elements seen only once.
So a page goes through an XML parser where it is read, and each of its records
becomes one JSON document: attributes as ``@name``, text beside attributes or
other elements as ``#text``, repeated elements as lists, an element with text
only as a string and an empty one as null.  Keys are in alphabetical order, so
equal records have equal documents.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from json.encoder import encode_basestring as quoted
from xml.parsers import expat

ROOT, OUTPUT, RECORD = ["MetaData"], ["MetaData", "outputData"], ["MetaData", "outputData", "record"]
TOTAL = [*OUTPUT, "result", "total"]
ARTICLE = [*RECORD, "articleInfo"]


class _Element:
    """An open element of a record: its attributes, pieces of text and the documents of its children."""

    __slots__ = ("attributes", "text", "children")

    def __init__(self, attributes: dict[str, str]):
        self.attributes, self.text, self.children = attributes, [], {}

    def document(self) -> str:
        text = "".join(self.text).strip()
        if not self.attributes and not self.children:
            return quoted(text) if text else "null"
        parts = {f"@{name}": quoted(value) for name, value in self.attributes.items()}
        if text:
            parts["#text"] = quoted(text)
        for name, found in self.children.items():
            parts[name] = found[0] if len(found) == 1 else f"[{','.join(found)}]"
        return "{" + ",".join(f"{quoted(name)}:{parts[name]}" for name in sorted(parts)) + "}"


class PageReader:
    """One result page: its hit total as text, and the article id and document of each record.

    ``usable`` tells whether the page is well-formed and has the service's root and
    output elements.  Without ``whole``, records are only counted and named.
    """

    def __init__(self, body: str | None, whole: bool = True):
        self.usable, self.total, self.records = False, None, []
        self._whole, self._path, self._open, self._text = whole, [], [], None
        if body is None:
            return
        # names stay as they are written; the text is UTF-8 whatever the page declares
        parser = expat.ParserCreate("utf-8")
        parser.buffer_text = True
        parser.StartElementHandler, parser.EndElementHandler = self._start, self._end
        parser.CharacterDataHandler = self._characters
        self._output = False
        try:
            parser.Parse(body.encode(), True)
            self.usable = self._output
        except expat.ExpatError:
            pass
        if not self.usable:
            self.total, self.records = None, []

    def _start(self, name: str, attributes: dict[str, str]) -> None:
        path = self._path
        path.append(name)
        if self._open:
            self._open.append(_Element(attributes))
        elif path == RECORD:
            self.records.append([None, None])
            if self._whole:
                self._open.append(_Element(attributes))
        elif path == OUTPUT:
            self._output = True
        elif path == TOTAL and self.total is None:
            self._text = []
        if path == ARTICLE and self.records[-1][0] is None:
            self.records[-1][0] = attributes.get("article-id")

    def _characters(self, text: str) -> None:
        if self._open:
            self._open[-1].text.append(text)
        elif self._text is not None and self._path == TOTAL:
            self._text.append(text)

    def _end(self, name: str) -> None:
        if self._text is not None and self._path == TOTAL:
            self.total, self._text = "".join(self._text), None
        if self._open:
            document = self._open.pop().document()
            if self._open:
                self._open[-1].children.setdefault(name, []).append(document)
            else:
                self.records[-1][1] = document
        self._path.pop()


def elements(document: str) -> Iterator[tuple[str, str | None]]:
    """Every element and attribute of a record's document as (path, value), the record itself at ``''``."""
    waiting = [("", json.loads(document))]
    while waiting:
        path, value = waiting.pop()
        if not isinstance(value, dict):
            yield path, value
            continue
        yield path, value.get("#text")
        below = f"{path}/" if path else ""
        for name, own in value.items():
            if name.startswith("@"):
                yield below + name, own
            elif name != "#text":
                waiting += [(f"{below}{name}[{k}]", item) for k, item in enumerate(own if isinstance(own, list) else [own], 1)]
