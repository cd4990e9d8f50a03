"""Text corpus preprocessing for language model training.

=================  ==========================================================================
``style_tree``     Web page main-content extraction using the entropy of per-site style trees.
``quotations``     Conversation thread reconstruction from quoted messages.
``quality``        Text statistics and robust outlier detection per language and source.
``line_dedup``     Corpus-wide removal of near-duplicate lines, keeping the first occurrence.
``simhash``        Near-duplicate document clustering.
``mixing``         Source mixing by target weight, in blocks of equal word count.
``pieces``         SentencePiece encoding via a corpus-wide distinct-word table, and decoding.
``token_shards``   Token ID storage in Simple-8b files.
``separators``     Document boundary detection in flat token files without an index.
``neighbours``     Approximate nearest-neighbour search over embeddings.
=================  ==========================================================================

``jobs`` runs these modules on a data directory. Nothing else in the library imports this package.
"""
