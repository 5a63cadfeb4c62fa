"""tallyspark: text search, weather roll-ups and mergeable statistics as Spark DataFrame jobs.

Every operator takes and returns DataFrames built from Spark's own expressions, so the same
code runs on a laptop session or a cluster. Sub-packages:

* ``functions`` - column expressions (tokenizers, fixed-width weather fields, query words)
* ``sources``   - readers and writers (book files, posting text, weather lines, key/value text)
* ``operators`` - the relational work (indexing, search, weather roll-ups, moments, sketches)
* ``plans``     - end-to-end jobs over a folder of tables, one function per job
* ``streaming`` - Structured Streaming versions of the ingest and roll-up jobs
"""

__version__ = "0.1.0"
