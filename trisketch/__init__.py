"""trisketch: triangle counting and Count Sketch stream statistics on Spark DataFrames.

Two families of jobs:

* graphs -- exact triangle counts over undirected edge lists and two estimators
  (vertex colouring and random edge buckets), plus the degree and clustering
  statistics that go with them;
* item streams -- exact frequencies, top-K items and second moments of the items
  that fall in a range, side by side with their Count Sketch estimates, over
  tables or Structured Streaming sources.

Every operator is a function from DataFrames to DataFrames built from Spark's own
column functions, so Catalyst plans it and nothing is collected to the driver.
"""

__version__ = "0.1.0"
