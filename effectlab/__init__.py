"""effectlab: additive group-effect modelling and model comparison on Spark.

The package loads box-score style tables, cleans and joins them, makes
reproducible stratified splits, fits sequential (optionally shrunken)
group-effect models, tunes their penalty and compares them with linear,
support-vector, nearest-neighbour, local-regression and random-forest
regressors.  All row-level work is expressed as DataFrame plans so that it
runs on executors; the driver only sees parameters and bounded summaries.
"""

__version__ = "0.1.0"
