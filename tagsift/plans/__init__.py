"""Named jobs over a folder of input tables.

Each job takes ``(spark, folder)``, where ``folder`` holds the Parquet tables
``question_pages``, ``feed_polls``, ``label_requests``, ``question_store`` and
``stop_list``, and returns a DataFrame.  Jobs that store results write them
under the session's work folder (see :mod:`tagsift.session`).
"""
