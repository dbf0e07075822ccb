"""Reusable table operators, written as Spark DataFrame transformations."""
