"""Jobs and reports, grouped by domain.

There are three kinds of functions. Transformations take DataFrames, contain the logic and work on
any table with the required columns. Streaming jobs, named ``stream_...``, take a source and an
output directory. Entry points take ``(spark, data_dir)`` and run either kind on the shop's stored
tables. If ``output`` is omitted, they write to a temporary path that lasts until the process exits.
"""
