"""Jobs over a workspace folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder of Parquet tables named ``chat_events``, ``chat_users``,
``chat_channels``, ``export_files``, ``corpus_files`` and ``source_files``.
Jobs that must write (tables, models, stream state) write under the session's
shared checkpoint folder; see :mod:`parley.session`.
"""
