"""clickcast: click-probability estimation on Spark DataFrames.

The library reads labeled and unlabeled ad impressions (typed tables or raw
CSV), builds one categorical vocabulary shared by training and scoring rows,
one-hot encodes the features, fits and cross-validates a regularized logistic
model with ``pyspark.ml``, measures it (ROC AUC, log-loss, calibration) and
writes one click probability per scoring row.

Sub-packages:

* ``sources``   -- table and CSV readers, CSV sinks, strict CSV validation.
* ``functions`` -- column expressions (value text, hashes, hour parsing).
* ``operators`` -- vocabulary, encoding, model fitting, metrics, tuning,
                   profiling and outcome handling, each DataFrame in / out.
* ``plans``     -- whole jobs and reports composed from the operators.
* ``streaming`` -- Structured Streaming versions of ingestion and merges.
"""

__all__ = ["schema", "session"]
