"""folio: sentence-level review features on Spark.

Samples whole books from raw review records to a review budget, cleans
review texts, splits them into sentences and tokens, and computes TF-IDF
with each sentence as a document, nested by review and by book. Every step
is a lazy DataFrame transformation made of Spark's built-in expressions.
"""

__version__ = "0.1.0"
