"""pelage: image featurization and linear-SVM breed classification on Spark.

Modules:

* ``functions``  column expressions (class from path, vector parsing, split, report text)
* ``sources``    readers of image collections, feature files and requests
* ``operators``  the example table, image decoding and embedding, the SVM trainer
* ``sinks``      one-file-per-row writers and single report files
* ``plans``      end-to-end jobs over a folder of source tables
* ``streaming``  incremental ingestion and featurization with Structured Streaming
"""
