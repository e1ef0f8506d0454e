"""Five-stage pipeline that turns raw documents into binary token records for training.

Each stage takes the SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, including any extra ones. Every stage accepts
an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.functions.columns import named
from shiplag.llm.decontamination import BenchmarkIndex
from shiplag.llm.language import has_letter, identify_languages, train_language_model
from shiplag.llm.mixing import SourceMixer, assign_round_robin_weights
from shiplag.llm.queries import SOURCE_WEIGHTS, read_table, write_and_audit_tokens
from shiplag.llm.simhash import NearDuplicates
from shiplag.runtime import new_scratch_dir
from shiplag.sources.files import temporary_folder

MIN_LANGUAGE_SCORE = 0.65


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a top language score below `MIN_LANGUAGE_SCORE`.

    The model is trained on the documents' own labels and scores labelled and unlabelled documents
    alike. If there are no labels, only documents without letters are dropped.
    """
    model = train_language_model(docs)
    if not model.automata:
        return docs.filter(has_letter(F.col("text")))
    scored_df = identify_languages(
        docs.select(F.struct(*map(named, docs.columns)).alias("doc"), "text"), model
    )
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash cluster. Also deduplicates identical rows and wordless texts."""
    return NearDuplicates(docs, shingle_words=3, max_distance=2).survivors()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% word overlap with the `benchmark` table. Documents with no words are kept."""
    return BenchmarkIndex(
        read_table(spark, sf_dir, "benchmark"), window=13
    ).clean_documents(docs, percent=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share of words.

    Documents with no words are dropped, and upsampled copies keep their original id. The copy that
    exhausts a source's word budget is truncated, so `n_chars` is recomputed.
    """
    mixer = SourceMixer(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), volume=1.0, max_epochs=3
    )
    return mixer.documents().withColumn("n_chars", F.length("text").cast("bigint"))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write one token record per row, including duplicates, and audit each by reading it back from its `path`."""
    return write_and_audit_tokens(docs, new_scratch_dir(spark, "tokens"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage's output is materialised as Parquet on shared storage, so losing an executor never
    recomputes an earlier stage. Intermediate tables are deleted at the end.
    """
    docs = read_table(spark, sf_dir, "documents")
    with temporary_folder(spark, "corpus-stages") as staging_dir:
        paths = [
            *(f"{staging_dir}/{name}" for name, _ in STAGES[:-1]),
            new_scratch_dir(spark, "corpus"),
        ]
        for (_, stage), path in zip(STAGES, paths):
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
