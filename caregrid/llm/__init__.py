"""Operators that prepare a text corpus for language-model training.

Each operator takes a ``documents`` DataFrame (``doc_id`` bigint, ``text``
string, any further columns) and runs as Spark jobs. Python workers import this
package, so a cluster needs it on the executors (``--py-files`` or installed).
"""
