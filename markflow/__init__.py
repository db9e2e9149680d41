"""markflow: learning-management analytics as Spark DataFrame jobs.

Marking queues, lock-out lists, workload counts and data-quality audits over
an LMS's tables, and reconciliation of CRM feeds (people, supervisors,
prior-learning credit) into change tables, in batch or as a stream.
"""

from markflow.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
