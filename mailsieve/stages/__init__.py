"""Spam filters as ``pyspark.ml`` stages, which can be combined with MLlib stages and saved as one ``PipelineModel``.

A filter pipeline has four stages, with these default input and output columns:

    email -> cleaner -> text -> tokenizer -> tokens -> vectorizer -> features -> classifier -> score, predicted

``features`` is an MLlib vector, and classifiers are trained on the 0/1 label column ``target``.
"""
