"""Jobs that run the corpus operators on a directory of tables, using the production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episurv.llm import (
    bpe,
    chat_format,
    decontamination,
    language_id,
    lexical_search,
    mixing,
    periodic_runs,
    permutation_index,
    quality,
    simhash,
    substring_dedup,
    token_files,
    toxicity,
)
from episurv.llm.periodic_runs import RUN_FIELDS
from episurv.llm.tables import in_fold, read_corpus_table
from episurv.workspace import materialize, new_scratch_path

TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (1, 2, 3)
# Folds held out of training, as (fold, number of folds).
HELD_OUT_LABELS = (0, 5)
HELD_OUT_LANGUAGES = (1, 3)


def score_toxicity(
    spark: SparkSession, input_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label, and whether it was ``held_out`` of training."""
    docs, labels = _load_documents_and_training_labels(spark, input_dir)
    return _predict_labels(
        docs,
        toxicity.train_toxicity_model(docs, labels).score(F.col("text")),
        threshold,
    )


def score_quality(
    spark: SparkSession, input_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's quality ``score``, ``predicted`` label, and whether it was ``held_out`` of training."""
    docs, labels = _load_documents_and_training_labels(spark, input_dir)
    return _predict_labels(
        docs, quality.train_quality_model(docs, labels).score(F.col("text")), threshold
    )


def identify_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's ``lang_pred``, ``score``, ``ambiguous``, and whether it was ``held_out`` of training."""
    docs = read_corpus_table(spark, input_dir, "documents")
    language = fit_language_model(docs).identify(F.col("text"))
    predictions = docs.select(
        "doc_id",
        in_fold(*HELD_OUT_LANGUAGES).alias("held_out"),
        language.alias("language"),
    )
    return predictions.select("doc_id", "held_out", "language.*")


def fit_language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Train the language identification model on the documents outside the held-out fold."""
    return language_id.train_language_model(docs.filter(~in_fold(*HELD_OUT_LANGUAGES)))


def find_neighbours(
    spark: SparkSession,
    input_dir: str,
    query_step: int = 20,
    k: int = 20,
    exact: bool = False,
) -> DataFrame:
    """Find the ``k`` nearest neighbours, among all embeddings, of each one whose id is divisible by ``query_step``.

    The approximate search targets a recall of 0.99. With ``exact``, every embedding is scored for every query.
    """
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    index = permutation_index.build_index(embeddings)
    queries = embeddings.filter(F.col("vec_id") % query_step == 0)
    return index.search_exactly(queries, k) if exact else index.search(queries, k)


def encode_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents as binary files; see ``write_and_audit_tokens``."""
    return write_and_audit_tokens(
        read_corpus_table(spark, input_dir, "documents"), output_dir, tokenizer_file
    )


def write_and_audit_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files, and read back each document's ``start``, ``n_tokens`` and the checksum ``ids_crc32``.

    By default, files are written to a new path in shared scratch storage and the vocabulary is loaded from
    ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    output_path = output_dir or new_scratch_path(spark, "tokens")
    token_files.write_token_shards(
        docs, output_path, tokenizer_file or _default_tokenizer_path(), END_OF_DOCUMENT
    )
    stored_tokens = token_files.read_token_shards(spark, output_path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def format_chats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each conversation as text segments with loss flags, and report whether its turn order is valid."""
    return chat_format.format_conversations(
        read_corpus_table(spark, input_dir, "conversations")
    )


def format_and_audit_chats(turns: DataFrame) -> DataFrame:
    """Format conversations and return digests of each example's re-parsed turns and of the text included in the loss."""
    examples = chat_format.format_conversations(turns)
    texts = examples.select(
        "conv_id",
        "valid",
        chat_format.formatted_text(F.col("segments")).alias("formatted"),
        chat_format.loss_text(F.col("segments")).alias("learned"),
    )
    parsed = texts.withColumn("turns", chat_format.parse_turns(F.col("formatted")))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def mix_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, along with its source's size and target."""
    sizes, plan = size_and_plan_mix(read_corpus_table(spark, input_dir, "documents"))
    sampled_words = (F.col("copies") * F.col("document.size")).alias("taken")
    assignments = mixing.assign_copies(sizes, plan)
    return assignments.select(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        sampled_words,
        "source",
    )


def size_and_plan_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the documents' word counts and the plan for a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    return sizes, mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )


def group_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, input_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def remove_repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages that duplicate an earlier document, and return removal counts and a digest of what remains."""
    cleaned = substring_dedup.remove_repeated_passages(
        read_corpus_table(spark, input_dir, "documents")
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def flag_benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the documents that contain a benchmark item."""
    docs, benchmark = (
        read_corpus_table(spark, input_dir, table)
        for table in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def report_leaked_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each benchmark item found in the corpus, with its length and document count."""
    docs, benchmark = (
        read_corpus_table(spark, input_dir, table)
        for table in ("documents", "benchmark")
    )
    return decontamination.count_hits_per_item(
        decontamination.find_contained_items(docs, benchmark)
    )


def audit_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return ``n_tokens`` and digests of the token ids and the decoded text."""
    codec = bpe.BytePairCodec.from_file(tokenizer_file or _default_tokenizer_path())
    docs = read_corpus_table(spark, input_dir, "documents")
    return docs.select("doc_id", codec.round_trip(F.col("text")).alias("trip")).select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("trip.ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def collapse_periodic_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's periodic ``runs`` and its ``collapsed`` text, with every run reduced to one period."""
    return _find_document_runs(read_corpus_table(spark, input_dir, "documents"))


def collapse_and_audit_runs(docs: DataFrame) -> DataFrame:
    """Return each document's ``n_runs``, its most repeated run, and digests of all runs and of the collapsed text.

    Ties for the most repeated run are broken by earliest start, then by shortest period.
    """

    def pick_most_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    lines = F.transform(
        "runs",
        lambda run: F.concat(
            F.concat_ws(",", *map(run.getField, RUN_FIELDS)), F.lit("\n")
        ),
    )
    with_best_run = _find_document_runs(docs).withColumn(
        "best", F.aggregate("runs", F.get("runs", 0), pick_most_repeated)
    )
    return with_best_run.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def index_documents(
    spark: SparkSession, input_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Save a search index of all documents to a new directory, and return its path and its document and shard counts.

    The directory defaults to a new path in shared scratch storage.
    """
    index_path = index_dir or new_scratch_path(spark, "index")
    lexical_search.build_index(read_corpus_table(spark, input_dir, "documents")).save(
        index_path
    )
    saved_index = lexical_search.open_index(spark, index_path)
    return spark.createDataFrame(
        [(index_path, saved_index.documents, saved_index.shards)],
        ["index_dir", "documents", "shards"],
    )


def search_documents(
    spark: SparkSession, input_dir: str, k: int = 20, index_dir: str | None = None
) -> DataFrame:
    """Return the top ``k`` documents for each benchmark item, with their ``rank`` and BM25 ``score``.

    If ``index_dir`` points to an index from ``index_documents``, no documents are read. Otherwise they are indexed first.
    """
    if index_dir:
        index = lexical_search.open_index(spark, index_dir)
    else:
        index = lexical_search.build_index(
            read_corpus_table(spark, input_dir, "documents")
        )
    return index.search(read_corpus_table(spark, input_dir, "benchmark"), k)


def _find_document_runs(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", periodic_runs.find_runs(F.col("text")).alias("found")
    ).select("doc_id", "found.*")


def _default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def _load_documents_and_training_labels(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    docs, labels = (
        read_corpus_table(spark, input_dir, table) for table in ("documents", "labels")
    )
    return docs, labels.filter(~in_fold(*HELD_OUT_LABELS))


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*HELD_OUT_LABELS).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
