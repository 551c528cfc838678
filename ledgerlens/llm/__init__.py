"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents (or conversations):

* ``simhash``         -- groups of near-identical documents by SimHash distance;
* ``decontaminate``   -- benchmark passages inside training documents;
* ``byte_bpe``        -- byte-level BPE encoding and decoding;
* ``quality_model``   -- a learned quality score;
* ``passages``        -- passages repeated across documents;
* ``quality_rules``   -- rule-based quality filters, cheapest rejection first;
* ``language``        -- language identification by code length;
* ``conversations``   -- maximal logged conversations, rendered for chat training;
* ``licenses``        -- licence notices and how much of each is present;
* ``site_lines``      -- boilerplate lines that many sites share;
* ``whitening``       -- embeddings on their leading principal components;
* ``pieces``          -- SentencePiece encoding and decoding;
* ``divergence``      -- how far the sources of a language differ in their words.

``queries`` applies them to a folder of tables.  Python code that runs on
executors is shipped by value, so a cluster needs numpy, pyarrow, regex,
sentencepiece and xxhash but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
