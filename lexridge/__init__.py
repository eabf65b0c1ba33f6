"""lexridge: text statistics and ridge regression as Spark DataFrame jobs.

The package is organised by what a module hands to the next one:

* ``functions`` -- column expressions (tokenising, pair-text parsing and
  formatting, CSV field checks) that stay inside Spark's code generation.
* ``sources`` -- readers and writers for the raw inputs: line files, whole-file
  corpora, saved term-score part files, labelled CSV lines and coefficient files.
* ``operators`` -- DataFrame-in, DataFrame-out building blocks: term and document
  frequencies, IDF, TF-IDF, top-k, cosine similarity, and the ridge regression
  objective, gradient, line search and training.
* ``plans`` -- named queries that read a folder of tables and return a result.
* ``streaming`` -- the same counts kept current by Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
