"""ranklake: ranked catalogue feeds as Spark jobs.

Landed API pages of two ranked feeds (a paged REST feed, ``MAL``, and a paged
GraphQL feed, ``ANI``) are turned into capped, ranked, normalised feeds, joined
side by side into a usage table, published as keyed index documents, and
analysed over days.  Everything is a DataFrame transformation; see README.md.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
