"""obsmart: an hourly weather-observation warehouse built on Spark.

The library turns recorded weather API calls into raw JSON envelopes, parses
and normalizes the landed files into flat observations with city-local dates
and times, checks their quality, and loads them into a star schema (one fact
table and five dimensions) so that repeating a load adds no duplicate facts.
Everything is expressed as Spark DataFrame plans; batch and streaming loads
share the same transformations.
"""

__version__ = "0.1.0"
