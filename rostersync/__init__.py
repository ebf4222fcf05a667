"""Set-based sync, diff and publish jobs for theatre schedules and their member rosters.

Landed HTTP responses (month listings and schedule details) go in; merged stored tables,
a change log, a reject table, notification rows and compact monthly JSON documents come out.
Every step is a DataFrame transformation built from Spark SQL built-ins.
"""

__all__ = ["jobs"]
