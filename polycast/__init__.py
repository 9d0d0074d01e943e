"""polycast: forecasting and forecast evaluation for daily hydrological series on Spark.

Every operator takes and returns DataFrames.  The package is organised as

* ``sources``    - readers and writers: the reading feed, export files, result folders;
* ``functions``  - column expressions shared by many operators (safe statistics, names);
* ``operators``  - DataFrame -> DataFrame building blocks (series preparation, splits,
                   skill metrics, polynomial networks, diagnostics);
* ``plans``      - end-to-end jobs that read the stored tables and return a result;
* ``streaming``  - the same upserts and skill tables fed by Structured Streaming.
"""

__version__ = "0.1.0"
