"""Jobs over the raw tables: each takes ``(spark, data_dir)`` and returns a
DataFrame. ``data_dir`` holds one Parquet folder per raw table
(``rating_lines``, ``title_lines``, ``reviews``, ``staged_ratings``,
``file_arrivals``)."""
