"""Training-data operators: cleaning, deduplicating, scoring, mixing and tokenising a text corpus.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the corpus tables of a folder.
"""
