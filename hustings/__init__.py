"""Campaign analytics on Spark: from candidates' social-media posts to election forecasts."""

__version__ = "0.2.0"
