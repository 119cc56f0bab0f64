"""Accessors for stored article documents held as JSON text.

A stored document is the XML record converted to JSON: attributes under
``@name``, element text beside attributes under ``#text``, repeated elements
as lists, a single element as a plain value and an empty element as ``null``.
So one field may be a string, an object, a list or null, and a key may be
missing altogether.  The text is parsed once into a ``VARIANT`` and every
accessor below works on that variant, which keeps three cases apart:

* key (or parent) absent  -> SQL NULL from the path lookup
* JSON ``null``           -> a variant null (``is_variant_null``)
* a value                 -> a typed variant

Every accessor is a built-in expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _null_string() -> Column:
    return F.lit(None).cast("string")


# Characters JSON allows as insignificant white space before a value.
_JSON_OBJECT_START = r"^[ \t\n\r]*\{"


def parse(doc: Column) -> Column:
    """Parse JSON text into a variant; malformed or empty text gives NULL.

    The parser stops after the first value.  So the text is parsed as the first
    item of a list that ends in the text's hash: if anything follows the value,
    the hash is not the second item.
    """
    mark = F.xxhash64(doc)
    listed = F.try_parse_json(F.concat(F.lit("["), doc, F.lit("\n,"), mark.cast("string"), F.lit("]")))
    whole = lambda v: F.when(F.try_variant_get(v, "$[1]", "long") == mark, F.try_variant_get(v, "$[0]", "variant"))
    return F.transform(F.array(listed), whole)[0]


def is_object_text(doc: Column, parsed: Column) -> Column:
    """True when ``doc`` parsed and is a JSON object.

    Valid JSON whose first token is ``{`` is an object, so the check never has
    to walk a large document.
    """
    return F.coalesce(parsed.isNotNull() & doc.rlike(_JSON_OBJECT_START), F.lit(False))


def get(v: Column, path: str) -> Column:
    """Sub-value at ``path`` as a variant; NULL when any step is absent.

    A JSON ``null`` on the way counts as absent, because no key can be
    looked up inside it.
    """
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """Coarse JSON type of a small variant value.

    ``OBJECT``, ``ARRAY``, ``STRING``, ``VOID`` (JSON null) or a scalar type
    name such as ``BIGINT``, ``DECIMAL`` or ``BOOLEAN``; NULL when ``v`` is.
    """
    return F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)


def _as_string(v: Column, path: str = "$") -> Column:
    return F.try_variant_get(v, path, "string")


def article_id(doc: Column) -> Column:
    """The article's own id, a non-empty string under ``articleInfo``; NULL without one."""
    v = get(doc, '$.articleInfo["@article-id"]')
    return F.when(kind(v) == "STRING", F.nullif(_as_string(v), F.lit("")))


def object_text(v: Column) -> Column:
    """``#text`` of an object as a string, ``''`` when it has none."""
    return F.coalesce(_as_string(v, '$["#text"]'), F.lit(""))


def _number_text(v: Column, doc: Column, key: str) -> Column:
    """A number as the document writes it, such as ``1.50``, which the parsed value no longer tells from ``1.5``.

    It is the first number under ``key`` in the text that has the value.
    """
    written = F.regexp_extract_all(doc, F.lit(rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda x: x.try_cast("double") == F.try_variant_get(v, "$", "double"))
    return F.coalesce(F.get(same, F.lit(0)), F.to_json(v))


def scalar_field(parent: Column, key: str, doc: Column) -> Column:
    """The journal or article field ``key`` as text, with the store's defaults; ``doc`` is the document's text.

    Absent -> ``''``; JSON null -> NULL; a string unchanged; an object -> its
    ``#text`` or ``''``; any other value -> its JSON text.
    """
    v = get(parent, f'$["{key}"]')
    k = kind(v)
    return (
        F.when(v.isNull(), F.lit(""))
        .when(F.is_variant_null(v), _null_string())
        .when(k == "STRING", _as_string(v))
        .when(k == "OBJECT", object_text(v))
        .otherwise(_number_text(v, doc, key))
    )


def _items(v: Column) -> Column:
    """The value as an array of variants: a list as is, anything else as one item."""
    return F.when(kind(v) == "ARRAY", F.try_variant_get(v, "$", "array<variant>")).otherwise(
        F.array(v)
    )


def _item_text(x: Column) -> Column:
    k = kind(x)
    return F.when(k == "STRING", _as_string(x)).when(k == "OBJECT", object_text(x)).otherwise(F.lit(""))


def author_list(group: Column) -> Column:
    """Normalise ``articleInfo.author-group`` into an array of author strings.

    Group absent, null, not an object or ``{}`` -> NULL (the record has no
    author group).  A group without an ``author`` key -> ``['']``.  An
    ``author`` that is null, a number or a boolean -> ``[]``; a string ``s``
    -> ``[s]``; an object -> ``[#text or '']``; a list -> one entry per item
    in order: a string as is, an object's ``#text`` or ``''``, else ``''``.
    """
    author = get(group, "$.author")
    ak = kind(author)
    return (
        F.when(
            group.isNull() | (F.schema_of_variant(group) == "OBJECT<>") | (kind(group) != "OBJECT"),
            F.lit(None).cast("array<string>"),
        )
        .when(author.isNull(), F.array(F.lit("")))
        .when(ak == "STRING", F.array(_as_string(author)))
        .when(ak == "OBJECT", F.array(object_text(author)))
        .when(ak == "ARRAY", F.transform(F.try_variant_get(author, "$", "array<variant>"), _item_text))
        .otherwise(F.array().cast("array<string>"))
    )


def lang_items(v: Column) -> Column:
    """Title or abstract value as ``array<struct<lang, text>>``.

    A string ``s`` -> ``(NULL, s)``; an object -> (``@lang``, ``#text``),
    either NULL when missing; any other item -> ``(NULL, NULL)``.  A single
    value is a one-item list; an absent or null value gives NULL.
    """

    def item(x: Column) -> Column:
        k = kind(x)
        lang = F.when(k == "OBJECT", _as_string(x, '$["@lang"]'))
        text = F.when(k == "STRING", _as_string(x)).when(k == "OBJECT", _as_string(x, '$["#text"]'))
        return F.struct(lang.alias("lang"), text.alias("text"))

    return F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("array<struct<lang:string,text:string>>")).otherwise(
        F.transform(_items(v), item)
    )


def original_text(v: Column) -> Column:
    """Text of the first object whose ``@lang`` is exactly ``original``.

    A list is searched in order, a single object is tested alone.  A match
    gives its ``#text`` (``''`` when it has none); a bare string, an absent or
    null value, or no match gives NULL.  Only the attribute decides.
    """
    candidates = F.filter(
        _items(v),
        lambda x: (kind(x) == "OBJECT") & F.coalesce(_as_string(x, '$["@lang"]') == "original", F.lit(False)),
    )
    first = F.get(candidates, 0)
    return F.when(v.isNull() | F.is_variant_null(v), _null_string()).when(first.isNotNull(), object_text(first)).otherwise(_null_string())


def first_text(v: Column) -> Column:
    """Text of the first item of a title value in any language, ``''`` by default.

    A list gives its first item, a single value is its own first item; the
    item's text is the string itself or its ``#text``.
    """
    item = F.when(kind(v) == "ARRAY", F.get(F.try_variant_get(v, "$", "array<variant>"), 0)).otherwise(v)
    k = kind(item)
    return (
        F.when(item.isNull() | F.is_variant_null(item), F.lit(""))
        .when(k == "STRING", _as_string(item))
        .when(k == "OBJECT", object_text(item))
        .otherwise(F.lit(""))
    )
