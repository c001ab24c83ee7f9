"""Preparing text corpora for language-model training, as Spark jobs.

Each module is one operation over a DataFrame of documents, web pages or vectors:

* ``toxicity``      string-kernel classifier that finds insults even when spelled with gaps
* ``languages``     language of a text from Viterbi-labelled spans
* ``simhash``       near-duplicate groups by SimHash bit distance
* ``mixing``        whole-document mixes of sources in given proportions
* ``pieces``        SentencePiece BPE encoding and decoding
* ``extraction``    main text of web pages by template deduction
* ``topk``          exact nearest neighbours by inner product
* ``warc``          WARC archives: writer and splittable reader
* ``imatch``        I-Match document fingerprints
* ``katz``          Katz backoff language model
* ``quality``       quality rules with limits per language and source
* ``negatives``     hard negatives for contrastive training
* ``alignment``     which tokens of two tokenizers correspond

``queries`` applies them to a folder of tables; ``storage`` and ``graph`` hold what
they share. Nothing outside this package imports it.
"""
