"""flowlens: explainable network intrusion detection on Spark.

Prepares network-flow tables, evaluates detectors, trains and compares classifiers, and explains
every prediction with Shapley-value, surrogate and gradient methods, as DataFrame jobs.
"""

import os as _os

# Batch kernels run NumPy inside forked Python workers, one task per core. A threaded BLAS pool
# started before the fork can deadlock there, so workers use one BLAS thread unless the caller
# already chose otherwise. This must be in the environment before the Spark session starts.
for _key in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
    _os.environ.setdefault(_key, "1")
