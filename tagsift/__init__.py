"""tagsift: classify tagged forum questions with Spark.

The library turns landed question-and-answer API responses into a stemmed
corpus, keeps a dictionary of document frequencies and a stop-word table,
fits a nearest-centroid (Rocchio) model over TF-IDF vectors and labels new
questions in batch or on a stream.  Every step is a DataFrame transformation,
so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
