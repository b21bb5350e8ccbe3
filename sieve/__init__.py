"""sieve: personal-data screening and phishing-URL screening on Spark.

``sieve.functions``  Column expressions (normalisation, detectors, masks, person attributes, URL
                     parsing and features, JSON payloads).
``sieve.operators``  DataFrame operators built from them (cells, findings, masking, people,
                     filters, reports, URL corpus, blocklist, model, screening).
``sieve.sources``    File formats (JSON lines, CSV, file listing).
``sieve.plans``      Jobs taking ``(spark, data_dir)`` and returning a DataFrame.
``sieve.streaming``  The URL screening stream.
"""
