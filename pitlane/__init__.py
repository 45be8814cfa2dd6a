"""pitlane: a PySpark pipeline and analytics library for motor-racing results.

Dated raw drops (circuits, races, constructors, drivers, results, pit stops,
lap times, qualifying, landed API pages) are typed into processed tables,
kept current with keyed upserts and a versioned row history, and turned into
race results, season standings and era-neutral dominance rankings.

Every job is a DataFrame transformation planned by Catalyst; storage is plain
Parquet registered in the Spark session catalog.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
