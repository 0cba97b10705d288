"""Pull-request and code-review analytics on Apache Spark.

Landing-zone records are staged, cleaned, validated and loaded into a star schema that backs the
delivery reports. See README.md for an overview of the packages.
"""

__version__ = "0.1.0"
