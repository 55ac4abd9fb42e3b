"""rarecast: rare-event classification over relational tables, on Spark.

The library joins a fact table and its related tables into one row per event,
profiles and cleans the result, makes a repeatable stratified split, encodes
features, trains classifiers and records their evaluation metrics. Every step
is a DataFrame transformation or a Spark ML estimator, so the same code runs on
a laptop and on a cluster.

Packages:

- ``sources``: declared table schemas, readers, delimited-text round trips and
  stored artefacts (models, encoders, run records).
- ``functions``: column expressions (strict and lenient parsing, ordering keys).
- ``operators``: DataFrame operators (assembly, profiling, cleaning, splitting,
  encoding, training, evaluation, validation, keyed upserts).
- ``plans``: the road-crash recipe and the named jobs built from the operators.
- ``streaming``: Structured Streaming jobs over the accident feed.
"""

__version__ = "0.1.0"
