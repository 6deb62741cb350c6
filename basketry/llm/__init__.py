"""Training-data operators: de-duplication, language, URL lists, archives, search, mixing, packing and secrets.

Each module holds one operator, DataFrame in and DataFrame out, and the query
that applies it to a folder of tables. ``documents`` has doc_id, text, lang and
source; ``pages`` has page_id, url and html; ``embeddings`` has vec_id and
embedding.
"""
