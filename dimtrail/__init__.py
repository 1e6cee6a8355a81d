"""dimtrail: Type 2 slowly changing dimensions on Spark.

Given a versioned history of a keyed table and a dated full snapshot of it,
dimtrail computes the next history: it opens versions for new and changed keys,
closes versions of changed and vanished keys at the day before the run, and
leaves everything else alone. Around that core it offers validation and
quarantine of snapshot keys, raw CSV ingestion, safe publishing of each history
version, history analytics (time travel, gaps, integrity checks) and
point-in-time joins of facts to dimension versions.

Everything is expressed with the DataFrame API so that Catalyst plans it and
executors run it; the caller owns the SparkSession.
"""

from dimtrail.spec import OPEN_END, DimensionSpec

__all__ = ["OPEN_END", "DimensionSpec"]
