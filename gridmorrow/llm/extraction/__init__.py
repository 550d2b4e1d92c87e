"""Main-text extraction from HTML using a linear-chain conditional random field (CRF).

Each page is split into leaf text blocks (:mod:`.blocks`). The CRF (:mod:`.crf`) labels each block as
content or boilerplate based on its ancestors and text. :mod:`.extractor` fits and applies the model
on Spark, and :mod:`.supervision` generates labels when no labelled pages are available.
"""
