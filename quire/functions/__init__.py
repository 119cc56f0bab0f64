"""Column-level helpers: text rules, JSON-document and XML-record accessors."""
