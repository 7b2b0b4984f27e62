"""Jobs that prepare text corpora for training language models.

Every operator takes and returns DataFrames; the modules named ``*_jobs`` read the
tables of a data folder and run an operator over them. Nothing outside this
subpackage imports it.
"""
