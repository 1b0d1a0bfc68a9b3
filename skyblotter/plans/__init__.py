"""Jobs: the batch rebuild, serving updates, diagnostics and reports, each a function of
(spark, source_dir) that reads the input tables of one folder and returns a DataFrame."""
