"""Composed jobs: each function takes ``(spark, root)``, reads the tables it
needs from the folder ``root`` and returns the result DataFrame."""
