"""Training-data preparation: operators over text documents and conversations.

Each module holds one operator with its own DataFrame interface and one
``..._table`` function ``(spark, source_dir)`` that applies it to a whole
delivered table. Nothing outside this package imports it.
"""
