"""pitwise: point-in-time feature preparation and binary classification on Spark.

The library turns raw, re-delivered support-call records into a point-in-time
model table (facts unknown when a call started are hidden, local wall clocks in
per-row time zones become relative times and calendar features), splits it
exactly and repeatably, fits logistic-regression and random-forest models with
``pyspark.ml``, and compares models with exact ROC curves, AUC and per-class
flag counts.  It also monitors scores logged by deployed models.

Sub-packages:

- ``sources``   declared schemas and checked loaders of the raw tables
- ``functions`` column expressions: wall-clock parsing, zones, masks, flags
- ``operators`` DataFrame operators: latest-record selection, exact ranked
                splits, category encoding, model fitting and evaluation
- ``plans``     end-to-end jobs built from the operators
- ``streaming`` Structured Streaming and incremental versions of the jobs
"""

__version__ = "0.1.0"
