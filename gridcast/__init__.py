"""Short-term electricity load forecasting over many regions, on Spark.

The package is organised by layer:

* ``functions`` - column expressions: time flooring, calendar keys, the
  forecast window, repeatable noise.
* ``sources`` - readers for the feed, seed and state tables, always with an
  explicit schema.
* ``operators`` - DataFrame-to-DataFrame transforms: key checks and upserts,
  time grids, alignment and gap filling, feature derivation, per-region
  forests, seasonal lookups.
* ``plans`` - jobs composed from the operators, each a function of
  ``(spark, data_dir)``: feed merges, the feature table, the forecast tick,
  reports over the feeds, the run log and the published forecasts.
* ``streaming`` - Structured Streaming versions of the feed merges, the
  arrival counter and the streaming forecast refresh.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
