"""Plans: whole jobs and query-level functions over a folder of tables."""
