"""Pipeline that turns raw documents into a source-mixed, tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` columns and drop any others. ``sf_dir`` is the directory
containing the ``documents`` and ``labels`` tables. Every stage accepts empty input.

Usage: ``python corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.jaccard_join import drop_near_duplicates
from tillworks.llm.line_dedup import remove_repeated_lines
from tillworks.llm.mixing import mixed_documents
from tillworks.llm.pieces import PieceModel, encode_pieces
from tillworks.llm.queries import read_table, train_toxicity_model
from tillworks.llm.toxicity import drop_toxic
from tillworks.scratch import intermediates, materialize
from tillworks.session import create_session
from tillworks.sources.store import TableStore

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Null and empty texts are kept."""
    return drop_toxic(docs.select(*COLUMNS), train_toxicity_model(docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each exact or near-duplicate group. Texts with no words are kept."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document and recompute ``n_chars`` for modified rows.

    A document is dropped only if the removal leaves no words. Null and empty texts are kept.
    """
    deduped_df = remove_repeated_lines(docs, carry=["lang", "source", "n_chars"])
    is_modified = F.size("removed") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    filtered_df = deduped_df.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def with_mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per document draw."""
    return mixed_documents(docs.select(*COLUMNS))


def as_piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token IDs with a round-trip check. Null and empty texts yield no IDs."""
    return encode_pieces(docs, PieceModel.load())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("source_mixing", with_mixed_sources),
    ("piece_encoding", as_piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory.

    Intermediate files are deleted; only the final stage's output is retained.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with intermediates(spark) as save:
        for _, stage in filter_stages:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def publish(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Like ``run``, but persist each stage's output to ``output_dir/<stage>.parquet``.

    An interrupted run resumes at the first incomplete stage and rebuilds all downstream stages.
    Complete tables are reused without validation, so a changed corpus needs a new ``output_dir``.
    """
    store, tables = TableStore(spark, output_dir), {}
    docs = read_table(spark, sf_dir, "documents")
    can_reuse = True
    for name, stage in STAGES:
        can_reuse = can_reuse and store.exists(name)
        docs = (
            store.read(name)
            if can_reuse
            else store.replace(name, stage(spark, docs, sf_dir))
        )
        tables[name] = docs
    return tables


def main() -> None:
    """Publish all stages and print the row count of each."""
    parser = ArgumentParser(
        description="Turn raw documents into a tokenized training corpus."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="where the stages' tables go; give it again to resume"
    )
    args = parser.parse_args()
    for name, df in publish(create_session(), args.tables, args.output).items():
        print(f"{name}: {df.count():,} rows")


if __name__ == "__main__":
    main()
