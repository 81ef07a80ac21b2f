"""cellflow: text and wide-column cell analytics as Spark DataFrame jobs.

The package is organised as

* ``functions`` - column expressions (tokenising, key rotation, list decoding, strict integers);
* ``sources``   - readers and writers for line files, text outputs and stored cell tables;
* ``operators`` - DataFrame -> DataFrame building blocks (cells, filters, joins, ordering, graphs, ...);
* ``plans``     - complete jobs over a folder of input tables, one function per job;
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

from cellflow.session import build_session, scratch_path, work_root

__all__ = ["build_session", "scratch_path", "work_root"]
