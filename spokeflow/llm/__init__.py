"""Preparing text for language-model training: archives, deduplication, screening, mixing.

Each module holds one operation as a DataFrame -> DataFrame function with its own
parameters, and a job ``(spark, tables_dir)`` that applies it to a whole stored table.
"""
