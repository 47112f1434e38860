"""tokenpulse: a Spark-native lake for crypto news sentiment and token prices.

Landed provider responses (news feeds and market charts) are parsed, validated and
written to a partitioned Parquet lake; a token dimension, daily closes and per-token
mention facts are derived from it and kept current by incremental refreshes, backfills
or Structured Streaming; analyses relate news sentiment to later price moves.

Every transformation is a DataFrame-to-DataFrame function built from Spark's own
operators, so Catalyst prunes, pushes down and plans the shuffles.
"""

__version__ = "0.1.0"
