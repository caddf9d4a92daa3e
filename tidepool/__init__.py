"""tidepool: event analytics on Spark.

Turns raw message feeds (shop behaviour, web access logs, logins, ad clicks,
CDN logs, orders and their change capture, site visits, call records) into
typed tables, and computes windowed counts, rankings, fraud and risk alerts,
running counters and keyed-table maintenance, in batch and as streams.

Every job is a DataFrame-to-DataFrame function so Catalyst plans it whole;
``tidepool.plans`` holds the jobs, ``tidepool.operators`` the reusable
distributed building blocks, ``tidepool.functions`` column expressions,
``tidepool.sources`` / ``tidepool.sinks`` the readers and writers, and
``tidepool.streaming`` the Structured Streaming forms.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
