"""markbook: attendance and assessment reporting on Spark.

Reads a tutoring service's operational tables (sessions, attendance marks,
test results, report requests and the report status ledger), builds the
service's reports and analytics as lazy DataFrame plans, and serves report
requests in batches or as a stream.
"""

from markbook.operators.filters import Filters
from markbook.sources.tables import Tables

__all__ = ["Filters", "Tables"]
