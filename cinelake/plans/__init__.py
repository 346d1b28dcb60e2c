"""Jobs over a folder of tables, and the refresh pipelines."""
