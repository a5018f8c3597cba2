"""Operators that turn raw text collections into training data.

Each module holds one operator with a general interface, and a function of
``(spark, folder)`` that applies it to a whole table of that folder:

* ``simhash`` - near-duplicate groups of documents by fingerprint distance
* ``quotations`` - reply-ordered chats rebuilt from quoted messages
* ``licenses`` - license notices, verbatim and reworded
* ``toxicity`` - toxic text by compression distance
* ``url_filter`` - allow and block verdicts for web addresses
* ``token_counts`` - unigram token counts without tokenizing words twice
* ``page_text`` - the main text of web pages
* ``packing`` - documents packed into fixed-length training sequences
* ``neighbours`` - nearest vectors from a hash-prefix forest
* ``decontamination`` - documents that hold passages of a benchmark
"""
