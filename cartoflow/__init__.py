"""cartoflow: points of interest from tagged map points, on Spark.

The library reads tagged map points and country boundaries, assigns each
point to the region that contains it with a distributed point-in-polygon
join, classifies points by their tags, writes a point store partitioned by
country and category, and answers lookups, summaries and change-feed
maintenance over it. Every step is a DataFrame transformation, so Catalyst
plans the whole job and nothing passes through the Spark driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
