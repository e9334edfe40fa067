"""Cross-chain bridge transfer analytics on Spark.

The package turns raw bridge transfer events and landed market feeds (token
prices, EUR reference rates, a market sentiment index) into a valued transfer
fact and daily marts, with profiling, data-quality checks, incremental and
streaming variants. Every step is a DataFrame-to-DataFrame function so that
Catalyst plans the whole job; jobs that store tables write Parquet into a
workspace folder.

Layout:
    sources/    table readers and writers, feed parsers, declared schemas
    functions/  column expressions (payload unpacking, safe casts, dates)
    operators/  staging, valuation, marts, quality, profiling, graph, sketches
    plans/      runnable jobs of (spark, source_dir) that compose the operators
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
