"""Feed harmonisation and sync on Spark.

The package stages yearly export snapshots, reshapes them to shared target
tables through a crosswalk of mapping rules, numbers and deduplicates the
result, and upserts it into the targets without overwriting rows that other
sources own. Every step is a DataFrame transformation; only sinks and sync
plans write.
"""

from feedsync.session import build_session, work_root
from feedsync.store import TableStore

__all__ = ["build_session", "work_root", "TableStore"]
