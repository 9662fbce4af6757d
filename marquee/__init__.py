"""marquee: a Spark-native film catalogue, ratings and review analytics engine.

The package turns raw rating files, topic dumps of movie and review messages,
downloaded discovery pages and service requests into a cleaned catalogue,
review tables, recommendation answers, search results and dashboard
aggregates.  Every operator is a DataFrame-to-DataFrame function built from
Spark SQL expressions, so the same logic runs in batch and in Structured
Streaming and scales out with the cluster.

Layout:

* ``functions``  column expressions: strict JSON field extraction, date and
  time parsing, text tokens, genre flags.
* ``sources``    readers and writers: stored tables, delimited rating files,
  topic folders or Kafka, discovery pages, sinks.
* ``operators``  the transforms: catalogue merge, reviews, rating validation,
  feed building and publishing, search, recommendation, dashboards,
  similarity, sketches and rating models.
* ``streaming``  Structured Streaming pipelines over the topics.
* ``plans``      end-to-end jobs that take a data folder and return a result.
"""

__version__ = "0.1.0"
