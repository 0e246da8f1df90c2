"""The jobs (file in, file out) and the named queries over a folder of tables."""
