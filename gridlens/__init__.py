"""gridlens: outage and weather analytics on Spark.

Loads yearly utility files (emergency calls and outages) and hourly weather
archives, links them into a star model, and answers where, when and why outages
happen, how long service takes, which assets affect the most customers, and how
outages relate to the weather.
"""

__version__ = "0.1.0"
