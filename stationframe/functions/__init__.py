"""Column expressions shared by the jobs; each returns a ``pyspark.sql.Column``."""
