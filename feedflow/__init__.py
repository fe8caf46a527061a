"""feedflow: load provider data feeds into bronze, silver and gold tables with Spark.

The first feed is a provider vaccination feed (pipe-delimited files). See the
README for the jobs and how to run them.
"""

from feedflow.spec import VACCINATION_FEED, FeedSpec

__all__ = ["FeedSpec", "VACCINATION_FEED"]
