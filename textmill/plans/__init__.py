"""The jobs, one module per kind of input; each ``name(lines)`` has a ``name_job(spark, tables_dir)``."""
