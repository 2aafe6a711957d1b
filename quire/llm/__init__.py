"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own DataFrame interface and the job
``(spark, folder)`` that applies it to a whole table:

* ``html``         main text of web pages
* ``pieces``       subword encoding and decoding with a given vocabulary
* ``sketches``     mergeable document fingerprints
* ``quality``      quality classifier
* ``shards``       balanced sharding of groups
* ``simhash``      near-duplicate groups by SimHash
* ``toxicity``     toxic spans and document scores
* ``mixing``       mixing sources to target weights
* ``rules``        quality rules with risk-controlled thresholds
* ``licenses``     license phrases and license templates
* ``phrases``      phrases whose words stand together more often than chance
* ``runs``         stretches of text that repeat themselves at once
* ``packing``      packing of token sequences to full length

``samples`` draws the bounded labelled samples that the two classifiers and no
other operator learn from.
"""
