"""Jobs as users run them: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of Parquet tables (``ping_messages``, ``ping_archive``,
``index_docs``, ``late_records``, ``offset_commits``). Jobs whose purpose is to
produce a table (a quarantine, a landing table, a compacted index) write it
under the session's shared checkpoint folder and return what they wrote, read
back, so the returned DataFrame does not recompute the whole lineage.
"""
