"""Score documents with a context-tree weighting language model and a word unigram baseline."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from clickmart.llm.blocks import TextBlock, utf8
from clickmart.llm.context_tree import byte_grams, gram_probabilities
from clickmart.llm.documents import deduplicate_by_id
from clickmart.llm.features import (
    HEAD_SIZE,
    FeatureExtractor,
    count_features,
    sum_weights,
)
from clickmart.sources.scratch import TempTables, materialize


def score_documents(
    docs: DataFrame, learn: Column, depth: int = 4, head_size: int = HEAD_SIZE
) -> DataFrame:
    """Score each full text with models trained on the documents where `learn` is true.

    Both models lowercase A-Z and predict an end-of-text marker. Returns per `doc_id`:

    - `score`, the log10 probability of its bytes under context trees of `depth` bytes; `n_bytes`,
      including the end marker; and `bits_per_byte`, the equivalent code length;
    - `base_score`, the log10 probability of its words under a unigram model with add-one
      smoothing; `n_tokens`, including the end marker; `n_known`, how many of those were seen in
      training; and `train_tokens`, the total number of training tokens.

    `head_size` limits how many features of a model are broadcast and does not affect results.

    A null or empty text contains only the end marker, and a null `learn` is false. With no training
    data, each byte costs eight bits. Rows with a null id are dropped, and the rest are deduplicated
    by id, keeping the maximum text. Other columns are ignored. Empty input returns an empty result.
    """
    is_training = coalesce(learn, lit(False)).alias("learn")
    texts_df = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), utf8().alias("text"), is_training)
    )
    return _word_scores(texts_df, head_size).join(
        _byte_scores(texts_df, depth, head_size), "doc_id"
    )


def _byte_scores(texts_df: DataFrame, depth: int, head_size: int) -> DataFrame:
    extractor = byte_grams(depth)
    with TempTables(texts_df.sparkSession) as temp_tables:
        model_df = gram_probabilities(
            temp_tables.store(count_features(texts_df, extractor)), depth
        )
    weights = {"score": col("log10_probability"), "n_bytes": lit(1)}
    return sum_weights(texts_df, extractor, model_df, weights, head_size).select(
        "doc_id",
        "score",
        col("n_bytes").cast("long"),
        (-col("score") * math.log2(10) / col("n_bytes")).alias("bits_per_byte"),
    )


def _words(block: TextBlock) -> tuple[pa.Array, np.ndarray]:
    words = block.words()
    return words.values.cast(pa.binary()), words.offsets


def _word_scores(texts_df: DataFrame, head_size: int) -> DataFrame:
    extractor = FeatureExtractor("binary", _words)
    in_vocab = col("learned") > 0
    model_df = materialize(count_features(texts_df, extractor))
    n_train_words, vocab_size = model_df.agg(
        F.sum("learned"), count_if(in_vocab)
    ).first()
    n_end_markers = texts_df.filter("learn").count()
    n_train_tokens, vocab_size = (n_train_words or 0) + n_end_markers, vocab_size + min(
        n_end_markers, 1
    )

    def log10_probability(count: Column) -> Column:
        return log10((count + 1) / (n_train_tokens + vocab_size + 1))

    weights = {
        "score": log10_probability(col("learned")),
        "known": in_vocab,
        "words": lit(1),
    }
    return sum_weights(texts_df, extractor, model_df, weights, head_size).select(
        "doc_id",
        (col("words").cast("long") + 1).alias("n_tokens"),
        (col("known").cast("long") + min(n_end_markers, 1)).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (col("score") + log10_probability(lit(n_end_markers).cast("long"))).alias(
            "base_score"
        ),
    )
