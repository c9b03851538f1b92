"""aerozone: air-pollution readings to ranked health-risk zones, on Apache Spark.

Readings are collapsed to one row per city, given seven standardised features,
clustered with K-Means and DBSCAN, scored by inertia and silhouette, projected with
PCA and reported as zone summaries, rankings and geocoded country markers.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few per-partition functions (Lloyd passes, distance blocks, CSV parsing) are
# shipped to Python workers by value, so executors run them without this package
# being installed or on their path; shipping the package with --py-files also works.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
