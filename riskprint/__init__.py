"""Credit-risk modelling on Apache Spark, based on the apps installed on an applicant's device.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``plans`` batch jobs, ``streaming`` streaming jobs, and ``queries``
predefined reports over a directory of the lender's tables.
"""

__version__ = "0.1.0"
