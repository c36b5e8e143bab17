"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents (or pages, or chat
logs) and the job that applies it to a folder of tables:

* ``quality_rules``  -- thresholds learnt per language and source.
* ``near_dedup``     -- near-duplicate groups by order-sensitive sketches.
* ``decontaminate``  -- documents that contain benchmark passages.
* ``secret_scan``    -- credentials, and whether many owners share them.
* ``bpe``            -- token ids of whole texts, and back.
* ``quality_model``  -- a quality score learnt from rough heuristics.
* ``paragraph_dedup`` -- paragraphs that repeat across documents.
* ``suffix_dedup`` -- passages of earlier documents removed to the byte.
* ``pii``            -- personal data, by form and by context.
* ``url_filter``     -- verdicts on page addresses.
* ``domain_sampling`` -- documents drawn by their likeness to a target collection.
* ``prefix_trie`` -- opening turns that conversations share.
* ``chat_log``       -- chat events folded into formatted conversations.
"""
