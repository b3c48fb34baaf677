"""Rebuild, clean and analyse exam response data on Apache Spark.

A *sitting* (``activity_id``) is one student's attempt at one *form* (``template_name``), which is
a fixed test or a practice bank. An *item* is a question, identified by its lower-cased name; each
*version* of it has its own id, and a *key* is its correct answer.
"""

__version__ = "0.1.0"
