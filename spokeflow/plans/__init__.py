"""Jobs: each reads the stored tables of one folder, composes operators and, where
the job publishes something, writes it. Every job takes ``(spark, tables_dir)``."""
