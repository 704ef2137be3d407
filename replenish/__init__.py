"""Demand forecasting and inventory planning for large catalogues, on Apache Spark.

``functions``   column expressions: calendars, error metrics, inventory formulas
``sources``     reading and writing tables and CSV files
``operators``   DataFrame transformations: history, features, profiles, accuracy, inventory
``models``      forecasting models, fitted per SKU or across SKUs
``plans``       batch jobs that chain operators and write their results
``streaming``   jobs that incrementally update stored tables as data arrives
``queries``     entry points that run each report and job on a directory of input tables
``scaling``     salted joins, range slicing and other ways to handle data skew
``cli``         the command-line interface
"""

__version__ = "0.1.0"
