"""cobalt: Spark-native analyses of taxi trips, a blockchain ledger, a zone graph and web-log streams.

The package is a set of ``DataFrame -> DataFrame`` operators (``cobalt.operators``), readers and
writers (``cobalt.sources``), column helpers (``cobalt.functions``), Structured Streaming runners
(``cobalt.streaming``) and the end-to-end analyses built from them (``cobalt.plans``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
