"""Jobs: one function per report or table, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the landed tables (``feed_pages``,
``media_catalogue``, ``raw_files``, ``index_snapshot``).
"""
