"""traceframe: Spark-native analytics over coding-agent conversation traces.

Session transcripts (JSONL lines) and lifecycle hook events are turned into
relational tables: indexed lines, messages, turns, generations, tool calls,
lifecycle outcomes, tracer state, scores and export records.  Every operator is
a ``DataFrame -> DataFrame`` (or ``Column -> Column``) function built on Spark
SQL, so Catalyst and AQE plan the work.
"""

__version__ = "0.1.0"
