"""ledgerlint: entity-master reconciliation and data-quality checks on Spark.

A submission is one uploaded workbook: a master list of consolidation units
(the reporting entities of a group) plus up to three operational extracts
(leases, employees, production sites).  The library maps sheet headers to a
canonical schema, translates unit codes through each user's crosswalk, runs
six data-quality rules, measures coverage, scores risk, stores runs and
compares them -- for every submission at once, as DataFrame plans.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
