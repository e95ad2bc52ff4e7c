"""cellframe: Spark jobs for global gridded climate-model output.

Model output is held as DataFrames keyed by run, time, level and HEALPix cell.
The package harmonises names and units, derives physical variables, regrids
lat/lon grids and triangular meshes onto HEALPix, builds zoom pyramids,
computes field statistics, and catalogs, merges, syncs and publishes stores.

Sub-packages:

* ``functions``  column expressions (HEALPix geometry, formulas, names)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    readers (tables, raw files, chunked array stores, catalogs)
* ``sinks``      writers (clustered tables, region rewrites, resumable writes)
* ``plans``      end-to-end jobs taking ``(spark, tables_dir)``
* ``streaming``  incremental ingest with Structured Streaming
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Functions of this package that run inside tasks (mapInPandas and
    # applyInPandas bodies) travel with the task, so executors need no
    # installed copy of the package.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
