"""Predefined reports that each run one operator over a full table in a corpus directory.

They return counts and digests instead of the transformed text, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from barloom.llm import (
    bpe,
    chat,
    jaccard,
    lines,
    mixing,
    substrings,
    token_files,
    toxicity,
)
from barloom.llm.nearest import ForestIndex
from barloom.llm.tables import read_corpus_table, get_vocabulary_path
from barloom.sources.scratch import staged, create_work_folder

EOD_TOKEN_ID = 2
QUERY_ID_MODULUS = 50
NUM_FOLDS = 5


def forest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, by cosine similarity, of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return ForestIndex(vectors, k=5).search(
        vectors.where(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping each only in the first document that has it, and report per-document results."""
    deduplicated = lines.drop_duplicate_lines(_read_document_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard.cluster_by_jaccard(
        _read_document_texts(spark, data_dir), width=3, threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a fifth of the labels held out.

    ``predicted`` thresholds the score at 0.5, and ``rejected`` uses the ``threshold`` calibrated for the language.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    held_out = (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    scored = staged(
        toxicity.score(docs, toxicity.fit(docs, labels), keep_text=False, unseen=True)
    )
    predicted = (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int")
    return toxicity.apply_thresholds(
        scored, toxicity.calibrate_thresholds(scored, labels, "unseen_score")
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )


def huffman_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as Huffman-coded token ids, read it back, and report each document's offset and checksum."""
    path = create_work_folder(spark, "tokens")
    tokenizer_file = get_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    token_files.write_tokens(
        _read_document_texts(spark, data_dir), path, tokenizer_file, EOD_TOKEN_ID
    )
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of the token ids and the decoded bytes."""
    ranks = bpe.read_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    return bpe.decode(
        bpe.encode(_read_document_texts(spark, data_dir), ranks), ranks
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with source weights 1, 2 and 3 assigned round-robin."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence of each, and report per-document results."""
    return substrings.remove_duplicate_substrings(
        _read_document_texts(spark, data_dir), window=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def summarize_conversations(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples, and summarize their parsed turns and trainable text per conversation.

    Each example contributes the turns that follow the previous reply.
    """

    def concat_in_turn_order(col_name: str) -> Column:
        return array_join(
            sort_array(collect_list(struct("n_turns", col_name)))[col_name], ""
        )

    examples = chat.expand_replies(turns, keep_unanswered=True)
    parsed = examples.select(
        "conv_id",
        "n_turns",
        chat.parse_turns(chat.incremental_text()).alias("new_turns"),
        chat.trainable_text().alias("reply"),
        length("text").alias("n_chars"),
    )
    turn_texts = transform(
        "new_turns",
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    return (
        parsed.withColumn("said", array_join(turn_texts, ""))
        .groupBy("conv_id")
        .agg(
            F.sum(size("new_turns")).alias("n_turns"),
            sha2(concat_in_turn_order("said"), 256).alias("turns_sha256"),
            zeroifnull(F.sum(length("reply"))).alias("loss_chars"),
            sha2(concat_in_turn_order("reply"), 256).alias("loss_sha256"),
            F.sum("n_chars").alias("formatted_chars"),
            count("reply").alias("n_examples"),
        )
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
