"""twinscore: score-parity and alert-overlap analytics on Spark.

Two scoring systems (side A, the candidate, and side B, the live system) score the
same payment transactions.  The library measures how often their scores agree,
turns scores into alerts with per-segment thresholds, and reports where the
alerts overlap or differ, by segment, hour, date and fraud status.  It also ships
table cleaning and descriptive statistics for packed measurement files, and
fair-share allocation of pool capacity, all as DataFrame jobs.
"""

from twinscore.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
