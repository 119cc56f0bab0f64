"""Plain SQL statements of what the extraction queries return.

Each constant is a single DuckDB query over the tables registered as views
under their own names (``article_docs``, ``author_records``,
``search_terms``).  They restate the rules with DuckDB's JSON functions, an
implementation independent of Spark's variant type, and the tests compare
the Spark queries with them.
"""

from __future__ import annotations

# Python's str.isspace class for RE2: ASCII white space (RE2's \s lacks \v),
# the separators U+001C-U+001F, NEXT LINE and the Unicode space separators.
_WS = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"


def _ustrip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _scalar(path: str) -> str:
    """A field under the store's defaults: absent '', null NULL, object #text."""
    return f"""CASE json_type(j, '{path}')
        WHEN NULL THEN ''
        WHEN 'NULL' THEN NULL
        WHEN 'VARCHAR' THEN json_extract_string(j, '{path}')
        WHEN 'OBJECT' THEN coalesce(json_extract_string(j, '{path}."#text"'), '')
        ELSE json_extract(j, '{path}')::VARCHAR END"""


def _nullsafe_scalar(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') IS NULL THEN '' ELSE {_scalar(path)} END"


_GROUP = '$.articleInfo."author-group"'
_AUTHOR = _GROUP + ".author"

_AUTHORS = f"""CASE
        WHEN coalesce(json_type(j, '{_GROUP}'), '') <> 'OBJECT' THEN NULL
        WHEN len(json_keys(j, '{_GROUP}')) = 0 THEN NULL
        WHEN json_type(j, '{_AUTHOR}') IS NULL THEN ['']
        WHEN json_type(j, '{_AUTHOR}') = 'VARCHAR' THEN [json_extract_string(j, '{_AUTHOR}')]
        WHEN json_type(j, '{_AUTHOR}') = 'OBJECT' THEN [coalesce(json_extract_string(j, '{_AUTHOR}."#text"'), '')]
        WHEN json_type(j, '{_AUTHOR}') = 'ARRAY' THEN list_transform(
            json_extract(j, '{_AUTHOR}[*]'),
            lambda x: CASE json_type(x)
                WHEN 'VARCHAR' THEN json_extract_string(x, '$')
                WHEN 'OBJECT' THEN coalesce(json_extract_string(x, '$."#text"'), '')
                ELSE '' END)
        ELSE []::VARCHAR[] END"""


def _original(path: str) -> str:
    """First object with @lang exactly 'original' in a list or single object."""
    items = f"""CASE json_type(j, '{path}')
            WHEN 'ARRAY' THEN json_extract(j, '{path}[*]')
            WHEN 'OBJECT' THEN [json_extract(j, '{path}')]
            ELSE []::JSON[] END"""
    hit = f"""list_filter({items}, lambda x: json_type(x) = 'OBJECT'
            AND json_type(x, '$."@lang"') IS NOT NULL
            AND json_extract_string(x, '$."@lang"') = 'original')[1]"""
    return f"""CASE WHEN {hit} IS NULL THEN NULL
        ELSE coalesce(json_extract_string({hit}, '$."#text"'), '') END"""


_TITLE = '$.articleInfo."title-group"."article-title"'
_ABSTRACT = '$.articleInfo."abstract-group".abstract'

_FIRST_ITEM = f"""CASE json_type(j, '{_TITLE}') WHEN 'ARRAY' THEN json_extract(j, '{_TITLE}[0]')
        ELSE json_extract(j, '{_TITLE}') END"""


def _lang_items(path: str) -> str:
    """A title or abstract value as a list of {lang, text}; a single value is one item."""
    item = """CASE json_type(x)
            WHEN 'VARCHAR' THEN {'lang': NULL::VARCHAR, 'text': json_extract_string(x, '$')}
            WHEN 'OBJECT' THEN {'lang': json_extract_string(x, '$."@lang"'), 'text': json_extract_string(x, '$."#text"')}
            ELSE {'lang': NULL::VARCHAR, 'text': NULL::VARCHAR} END"""
    return f"""CASE WHEN json_type(j, '{path}') IS NULL OR json_type(j, '{path}') = 'NULL' THEN NULL
        WHEN json_type(j, '{path}') = 'ARRAY' THEN list_transform(json_extract(j, '{path}[*]'), lambda x: {item})
        ELSE list_transform([json_extract(j, '{path}')], lambda x: {item}) END"""


# True when doc is a JSON object; json_type only ever sees valid text.
_IS_OBJECT = "coalesce(CASE WHEN json_valid(doc) THEN json_type(doc) END = 'OBJECT', false)"


# One row per distinct doc_id whose doc is a JSON object, with every record column.
_RECORDS = f"""
WITH docs AS (
    SELECT doc_id, any_value(doc) AS doc FROM article_docs GROUP BY doc_id
), objects AS (
    SELECT doc_id, doc::JSON AS j FROM docs
    WHERE {_IS_OBJECT}
), records AS (
    SELECT doc_id,
        {_nullsafe_scalar('$.journalInfo."journal-name"')} AS journal_name,
        {_nullsafe_scalar('$.journalInfo."publisher-name"')} AS publisher_name,
        {_nullsafe_scalar('$.journalInfo."pub-year"')} AS pub_year,
        {_nullsafe_scalar('$.articleInfo."article-categories"')} AS article_categories,
        {_AUTHORS} AS authors,
        {_lang_items(_TITLE)} AS titles,
        {_lang_items(_ABSTRACT)} AS abstracts,
        {_original(_TITLE)} AS article_title,
        {_original(_ABSTRACT)} AS abstract,
        CASE json_type({_FIRST_ITEM})
            WHEN 'VARCHAR' THEN json_extract_string({_FIRST_ITEM}, '$')
            WHEN 'OBJECT' THEN coalesce(json_extract_string({_FIRST_ITEM}, '$."#text"'), '')
            ELSE '' END AS first_title
    FROM objects
), raw_authors AS (
    SELECT doc_id, a.pos - 1 AS author_pos, a.raw
    FROM records, LATERAL (SELECT unnest(authors) AS raw, generate_subscripts(authors, 1) AS pos) a
    WHERE authors IS NOT NULL
), split AS (
    SELECT doc_id, author_pos, raw,
        {_ustrip("split_part(raw, '(', 1)")} AS author,
        CASE WHEN strpos(raw, '(') = 0 OR strpos(raw, ')') = 0 THEN NULL
             WHEN strpos(raw, ')') > strpos(raw, '(') THEN {_ustrip("substr(raw, strpos(raw, '(') + 1, strpos(raw, ')') - strpos(raw, '(') - 1)")}
             ELSE '' END AS affiliation
    FROM raw_authors
), author_rows AS (
    SELECT r.doc_id, s.author_pos, r.journal_name, r.publisher_name, r.pub_year,
        r.article_categories, s.author, s.affiliation
    FROM records r JOIN split s USING (doc_id)
    WHERE r.article_categories IS NOT NULL
), paper_rows AS (
    SELECT doc_id, journal_name, publisher_name, pub_year, article_categories,
        article_title, abstract, authors
    FROM records
    WHERE article_categories IS NOT NULL AND authors IS NOT NULL
      AND article_title IS NOT NULL AND abstract IS NOT NULL
)"""

RECORDS_TABLE = _RECORDS + """
SELECT doc_id, journal_name, publisher_name, pub_year, article_categories, titles, abstracts, authors
FROM records"""

RECORD_FIELDS = _RECORDS + """
SELECT doc_id, journal_name, publisher_name, pub_year, article_categories FROM records"""

NORMALIZE_AUTHORS = _RECORDS + """
SELECT doc_id, authors FROM records"""

ELIGIBLE_RECORDS = _RECORDS + """
SELECT doc_id, article_categories, authors FROM records
WHERE article_categories IS NOT NULL AND authors IS NOT NULL"""

AUTHOR_NAME = _RECORDS + """
SELECT doc_id, author_pos, raw, author FROM split"""

AUTHOR_AFFILIATION = _RECORDS + """
SELECT doc_id, author_pos, raw, affiliation FROM split"""

AUTHOR_ROWS = _RECORDS + """
SELECT * FROM author_rows"""

AUTHOR_TABLE = _RECORDS + """
SELECT * FROM author_rows
WHERE journal_name IS NOT NULL AND publisher_name IS NOT NULL AND pub_year IS NOT NULL
  AND article_categories IS NOT NULL AND author IS NOT NULL AND affiliation IS NOT NULL"""

COMPLETE_RECORDS = _RECORDS + """
SELECT * FROM author_rows
WHERE doc_id NOT IN (
    SELECT doc_id FROM author_rows
    WHERE coalesce(journal_name, '') = '' OR coalesce(publisher_name, '') = ''
       OR coalesce(pub_year, '') = '' OR coalesce(article_categories, '') = ''
       OR coalesce(author, '') = '' OR coalesce(affiliation, '') = '')"""

ORIGINAL_TITLE = _RECORDS + """
SELECT doc_id, article_title FROM records"""

ORIGINAL_ABSTRACT = _RECORDS + """
SELECT doc_id, abstract FROM records"""

FIRST_TITLE = _RECORDS + """
SELECT doc_id, first_title FROM records"""

PAPER_ROWS = _RECORDS + """
SELECT * FROM paper_rows"""

PAPER_AUTHOR_ROWS = _RECORDS + f"""
SELECT p.doc_id, a.pos - 1 AS author_pos, p.journal_name, p.publisher_name, p.pub_year,
    p.article_categories, p.article_title, p.abstract,
    {_ustrip("split_part(a.raw, '(', 1)")} AS author,
    CASE WHEN strpos(a.raw, '(') = 0 OR strpos(a.raw, ')') = 0 THEN NULL
         WHEN strpos(a.raw, ')') > strpos(a.raw, '(') THEN {_ustrip("substr(a.raw, strpos(a.raw, '(') + 1, strpos(a.raw, ')') - strpos(a.raw, '(') - 1)")}
         ELSE '' END AS affiliation
FROM paper_rows p, LATERAL (SELECT unnest(p.authors) AS raw, generate_subscripts(p.authors, 1) AS pos) a"""

def _when_object(expr: str) -> str:
    return f"CASE WHEN {_IS_OBJECT} THEN {expr} END"


# Per stored row: whether doc is a JSON object, its $oid and top-level keys.
SCAN_DOCUMENTS = f"""
SELECT doc_id,
    {_IS_OBJECT} AS valid,
    {_when_object("json_extract_string(doc, '$._id.\"$oid\"')")} AS oid,
    coalesce({_when_object("json_type(doc, '$.journalInfo') IS NOT NULL")}, false) AS has_journal,
    coalesce({_when_object("json_type(doc, '$.articleInfo') IS NOT NULL")}, false) AS has_article
FROM article_docs"""

DOCUMENT_COUNT = f"""
SELECT count(*) AS rows, count(DISTINCT doc_id) AS documents,
    count(DISTINCT CASE WHEN {_IS_OBJECT} THEN doc_id END) AS valid_documents
FROM article_docs"""

QUARANTINE_DOCUMENTS = f"""
SELECT doc_id,
    CASE WHEN {_ustrip('doc')} = '' THEN 'empty'
         WHEN NOT json_valid(doc) THEN 'malformed'
         ELSE 'not_object' END AS reason,
    any_value(doc) AS raw
FROM article_docs
WHERE NOT {_IS_OBJECT}
GROUP BY doc_id, reason"""

# Author rows of the earlier extraction without a NULL in the six fields.
DROP_NULL_ROWS = """
SELECT row_id, record_id, author_pos, journal_name, publisher_name, pub_year,
    article_categories, author, affiliation
FROM author_records
WHERE journal_name IS NOT NULL AND publisher_name IS NOT NULL AND pub_year IS NOT NULL
  AND article_categories IS NOT NULL AND author IS NOT NULL AND affiliation IS NOT NULL"""

PREVIEW_ROWS = DROP_NULL_ROWS + """
ORDER BY row_id
LIMIT 20"""

PAPER_TABLE = PAPER_ROWS

# Every embedding as an array of doubles with its first element.
VECTOR_COLUMNS = """
SELECT vec_id, embedding::DOUBLE[] AS "values", (embedding::DOUBLE[])[1] AS first
FROM embeddings"""


def _tokens(col: str) -> str:
    """Lower-case and split at ASCII white space; trailing empties dropped, '' -> [''], blank -> []."""
    ws = r"[ \t\n\x0b\x0c\r]"
    return f"""CASE WHEN {col} = '' THEN ['']
        WHEN regexp_full_match({col}, '{ws}+') THEN []::VARCHAR[]
        ELSE regexp_split_to_array(regexp_replace(lower({col}), '{ws}+$', ''), '{ws}') END"""


_SIX = ["journal_name", "publisher_name", "pub_year", "article_categories", "author", "affiliation"]

# One row per distinct row_id of the complete author rows, with the six token arrays.
TOKENIZE_FIELDS = f"""
SELECT row_id, {", ".join(f"any_value({_tokens(c)}) AS {c}_tokens" for c in _SIX)}
FROM author_records
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _SIX)}
GROUP BY row_id"""


# One page-1 search URL per search term (placeholder endpoint and key of the query).
KEYWORD_REQUESTS = """
SELECT term_id, keyword, 1 AS page,
    'https://api.example.org/search?apiCode=articleSearch&key=KEY&title=' || url_encode(keyword)
        || '&displayCount=100&page=1' AS url
FROM search_terms"""
