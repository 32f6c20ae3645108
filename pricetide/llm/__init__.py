"""Preparation of large text collections: filtering, deduplication, redaction and tokenising.

Every module holds one operator as ``DataFrame -> DataFrame`` functions with
parameters, and a job ``(spark, tables_dir) -> DataFrame`` that applies the
operator to a whole landed table.
"""
