"""Operators for preparing language-model training data, as Spark jobs.

Near-duplicate detection, quality and toxicity scores, secret scans, token
counts, sequence packing, language-model scores and vector search.  Each module
holds one operator with its general interface and the ready-made job over the
tables of a folder, a function of ``(spark, folder)``.
"""
