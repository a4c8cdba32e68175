"""Operators that prepare text for language-model training, as Spark jobs.

Each module holds one operator with a general interface on DataFrames;
``jobs`` applies them to the tables of a data folder.  Two helper modules
serve several operators: ``wordstream`` splits whole batches of texts into
words with numpy, and ``dictionary`` looks up every distinct word of a corpus
once.
"""
