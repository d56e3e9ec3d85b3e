"""Spark-native pipeline for country-year economic panels.

Loads delivered CSV into typed raw, staging and report tables, expands sparse
series onto a full calendar, fills gaps, computes regional totals and shares,
and checks every layer with declared data-quality rules. See ``README.md``.
"""

__version__ = "0.1.0"
