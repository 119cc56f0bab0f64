"""DataFrame operators: records, extraction, harvest, features and clustering."""
