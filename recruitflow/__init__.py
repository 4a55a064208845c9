"""recruitflow: hiring intake and application metrics on Spark.

Profile responses become stored candidates, submissions become scored
applications, published application messages feed running metrics, and
the metric changelogs feed a dashboard.  Every job is a DataFrame plan, so
the same operators serve batch tables and Structured Streaming queries.
"""

from recruitflow.session import build_session, work_root

__all__ = ["build_session", "work_root"]
