"""Composed jobs and reports. Every public query is a function of ``(spark, folder)``."""
