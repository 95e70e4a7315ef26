"""listingkit: property-listing analytics on Spark.

Fetched result pages are parsed into raw listing rows (bronze), typed and
de-duplicated into one row per listing id (silver), and summarised into
metrics and counts (gold), with market, history, data-quality, geographic,
streaming and model jobs over those layers.  Everything is a DataFrame
transformation planned by Spark; see the README for the list of jobs.
"""
